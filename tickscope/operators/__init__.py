"""DataFrame-to-DataFrame operators of the anomaly pipeline."""
