"""Feature encoding, clustering, classification and hyperparameter tuning, built on MLlib."""
