"""Models trained on curated trip data, each from aggregates computed in a single pass."""
