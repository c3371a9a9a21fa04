"""DataFrame operators: cleaning, profiling, aggregation, windows, joins, sketches, models."""
