"""Feature engineering, training and persistence for delay and clustering models."""
