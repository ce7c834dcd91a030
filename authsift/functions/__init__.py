"""Column expressions that use only built-in Spark functions and are independent of the session time zone."""
