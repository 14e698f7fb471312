"""Machine learning models trained on member behaviour."""
