"""Column expressions for timestamps, the JSON wire format and window summary lines."""
