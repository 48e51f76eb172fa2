"""Models trained on the catalogue and its graph. Predictions are deterministic."""
