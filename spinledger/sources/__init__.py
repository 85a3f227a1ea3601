"""Data sources and sinks: the web API, the landing area and the stored tables."""
