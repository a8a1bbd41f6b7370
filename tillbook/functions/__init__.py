"""Column expressions for money, wall-clock times, cursor strings and codes. All run in the JVM (no Python UDFs)."""
