"""Column expressions for cleaning readings; all run inside Spark's generated code."""
