"""Flight store builds, maintenance and load monitoring."""
