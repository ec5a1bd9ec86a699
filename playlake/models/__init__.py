"""Models trained on event data: segmentation, return prediction, forecasting and anomaly scoring."""
