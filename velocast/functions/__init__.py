"""Column expressions: ``Column -> Column`` building blocks used by the jobs."""
