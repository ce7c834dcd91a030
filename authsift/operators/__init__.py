"""General-purpose DataFrame operators that Spark lacks. All are skew-safe: none sends a hot key to a single task."""
