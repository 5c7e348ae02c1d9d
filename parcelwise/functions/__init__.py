"""Column-to-column functions: native Spark expressions, no Python per row."""
