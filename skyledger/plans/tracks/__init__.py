"""Aircraft tracks: flights, movements, airspace usage and models trained on them."""
