"""Models fitted to readings: random forests, model bundles, baseline factors and clusters."""
