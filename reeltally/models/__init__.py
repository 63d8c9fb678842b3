"""Models trained on the ratings, each with support for evaluation on held-out data."""
