"""Classifiers trained on the model table to validate the preprocessing."""
