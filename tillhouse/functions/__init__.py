"""Column expressions for raw text parsing, date bucketing and sales measures."""
