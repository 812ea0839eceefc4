"""Column expressions: scoring, tokenising, translation, display formatting and time parsing."""
