"""Column expressions shared by the operators (strings, dates, markets, symbols)."""
