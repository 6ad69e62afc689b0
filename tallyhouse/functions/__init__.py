"""Column expressions for parsing, measures, calendar attributes and display formatting."""
