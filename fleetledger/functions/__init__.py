"""Column expressions and small fixed dimensions shared by the jobs."""
