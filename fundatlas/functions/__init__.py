"""Column expressions and column-name helpers. All expressions run natively in the JVM."""
