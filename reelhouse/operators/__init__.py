"""Schema-agnostic DataFrame steps built from Spark's own operators."""
