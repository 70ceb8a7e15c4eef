"""Aircraft ownership and activity reports, built by joining positions to the registry."""
