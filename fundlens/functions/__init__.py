"""Column expressions: the business rules as built-in Spark functions."""
