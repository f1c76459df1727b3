"""Models trained on observations: curve fits, forecasts, clusters, estimates and fault scores."""
