"""Column expressions over access-log text; all run inside the JVM."""
