"""DataFrame-to-DataFrame operators: cleaning, filters, reports, joins, indexes."""
