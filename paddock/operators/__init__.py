"""Table-agnostic DataFrame operators: transforms, joins, summaries, quality checks and statistics."""
