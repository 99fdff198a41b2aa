"""Column expressions composed only of built-in functions, so they run in the JVM."""
