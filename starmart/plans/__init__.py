"""plans of the starmart package."""
