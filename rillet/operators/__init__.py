"""DataFrame operators: row maps, batch aggregates, joins, layout, sketches and user-code hooks."""
