"""Platform cost reporting: compute, storage and budget tracking."""
