"""Table operators of the review pipeline, one module per concern."""
