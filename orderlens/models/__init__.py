"""Order and payment models for prediction, segmentation, forecasting and recommendation."""
