"""Predictors, model evaluation, and ratings learned from match results."""
