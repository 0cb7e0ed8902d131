"""MLlib models trained on features derived from the refined tables."""
