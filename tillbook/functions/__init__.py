"""Column expressions for field parsing, row validation, monetary arithmetic and business labels."""
