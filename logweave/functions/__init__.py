"""Column expressions over raw log lines, and the patterns and rules they use."""
