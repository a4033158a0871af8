"""Input table readers, parsers for the raw files they contain, and result storage."""
