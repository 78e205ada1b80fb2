"""DataFrame operators: projections, joins, aggregates, reshaping, windows, sorting, sets, changes, quality, layout."""
