"""Column expressions for JSON values, text and dates. All of them run in the JVM."""
