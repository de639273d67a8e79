"""Features, splits, PCA, metrics and classifiers for high-wind prediction."""
