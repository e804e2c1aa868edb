"""Sources and sinks for tables, files, topics and high-water marks."""
