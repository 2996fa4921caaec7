"""Column-expression rules shared by the jobs."""
