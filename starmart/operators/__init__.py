"""operators of the starmart package."""
