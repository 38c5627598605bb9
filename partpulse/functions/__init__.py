"""Column expressions and calendar arithmetic. Nothing here triggers a Spark job."""
