"""End-to-end jobs over a folder of station tables."""
