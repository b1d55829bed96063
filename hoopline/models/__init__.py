"""Fitting, evaluating, saving and applying the prediction models."""
