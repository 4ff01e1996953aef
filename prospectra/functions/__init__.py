"""Column expressions for text, scores, URLs, time and HTML."""
