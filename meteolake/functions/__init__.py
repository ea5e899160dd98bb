"""Column expressions for the feed's data formats. All of them run inside the JVM."""
