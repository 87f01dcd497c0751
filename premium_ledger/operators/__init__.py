"""DataFrame transformations for each step of premium collection."""
