"""Loading and storing station tables."""
