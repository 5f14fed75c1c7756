"""Column expressions for feed parsing, dates, colours, links and HTML."""
