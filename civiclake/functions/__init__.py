"""Column expressions for cleaning and parsing. All of them run inside the JVM."""
