"""Column expressions: typed parsing of landed text and validation rules."""
