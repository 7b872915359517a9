"""Feature engineering: build scaled, encoded customer features from transactions."""
