"""Column expressions for the traffic domain, using only built-in Spark SQL functions (no UDFs)."""
