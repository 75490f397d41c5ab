"""DataFrame-to-DataFrame operators: filters, aggregations, joins, rankings."""
