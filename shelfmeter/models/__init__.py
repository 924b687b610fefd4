"""Models trained on traffic data, each with support for evaluation on held-out data."""
