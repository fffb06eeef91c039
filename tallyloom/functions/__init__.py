"""Column expressions for names, numbers and dates. All of them run inside the JVM."""
