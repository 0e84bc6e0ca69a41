"""Card transactions: profiling, sampling and fraud classifiers."""
