"""sources of the starmart package."""
