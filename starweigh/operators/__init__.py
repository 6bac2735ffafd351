"""DataFrame transformations that are safe on large and heavily skewed input."""
