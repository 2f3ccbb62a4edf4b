"""streaming of the starmart package."""
