"""Models trained on historical collections and journals."""
