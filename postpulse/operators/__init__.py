"""DataFrame operators: windows, trends, keywords, reports, merges, replays, quality checks, sketches, display and learning."""
