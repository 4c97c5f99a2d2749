"""Business logic that transforms the five input tables into features and reports."""
