"""Models trained on the logs: segmentation, risk and anomaly scoring, recommendations and factors."""
