"""Column expressions for wall-clock time, trading rules and result metrics."""
