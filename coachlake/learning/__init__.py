"""Prediction, segmentation, forecasting and recommendation models trained on session history."""
