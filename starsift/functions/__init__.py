"""Column expressions: text, URLs, dates, numbers, JSON and HTML."""
