"""Feature engineering. Each game's features are computed from earlier games only."""
