"""Regression, classification and clustering on MLlib, with evaluation metrics."""
