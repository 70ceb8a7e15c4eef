"""Daily temperatures by location."""
