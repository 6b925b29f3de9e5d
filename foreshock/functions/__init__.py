"""Column expressions composed from Spark built-in functions, so they run in the JVM."""
