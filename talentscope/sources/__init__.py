"""Scans and sinks: typed table readers, delimited text, score sheets and the store."""
