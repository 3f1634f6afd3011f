"""Column expressions for arithmetic, dates and times, JSON, names and football rules."""
