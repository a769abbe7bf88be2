"""Boosted-tree response models on MLlib: feature vectors, early stopping and cross-validation."""
