"""Column builders. All are made of built-in expressions, so they run as generated JVM code."""
