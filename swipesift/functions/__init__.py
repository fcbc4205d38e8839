"""Column expressions: they describe one row or one aggregate and start no job."""
