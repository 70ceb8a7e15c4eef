"""Order details delivered as JSON arrays."""
