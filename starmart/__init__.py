"""starmart: a star-schema warehouse and reports for a game app's usage and subscriptions, on Spark."""

__version__ = "0.1.0"
