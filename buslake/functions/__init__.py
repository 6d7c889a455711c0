"""Column expressions for timestamps, coordinates, names and parsing. All run natively in the JVM."""
