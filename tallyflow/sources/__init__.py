"""Sources and sinks: manifest, archives, member lines, parsers and stored tables."""
