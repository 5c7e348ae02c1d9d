"""Column-agnostic relational cores reused by the jobs."""
