"""DataFrame -> DataFrame operators over station readings."""
