"""House sales: profiling, feature engineering and price models."""
