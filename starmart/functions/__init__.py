"""functions of the starmart package."""
