"""Impression log jobs composed from the operators: feature engineering, training, scoring and maintenance."""
