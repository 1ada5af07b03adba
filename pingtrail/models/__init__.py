"""Models trained on ping history: prediction, forecasting, anomaly detection and road network inference."""
