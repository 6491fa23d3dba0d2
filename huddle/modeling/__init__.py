"""Splitting, encoding, class weighting and the random forest model."""
