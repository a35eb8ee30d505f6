"""Table pipelines: dimensions, facts, summaries and reports, and the daily load."""
