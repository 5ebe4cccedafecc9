"""Soft-margin SVM classifiers with the RBF kernel exp(-gamma * squared distance)."""
