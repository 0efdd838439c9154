"""Column expressions: text, labels, numbers and nested text."""
