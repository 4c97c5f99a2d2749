"""Customer analytics on Spark: exploration, segmentation and purchase propensity."""

__version__ = "0.1.0"
