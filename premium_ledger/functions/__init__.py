"""Column expressions for money, dates, text and journal labels."""
