"""Forecasting, imputation, segmentation and recommendation models trained on the shop's tables."""
