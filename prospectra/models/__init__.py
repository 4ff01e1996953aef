"""Forecasting, classification and segmentation models trained on the catalogue."""
