"""DataFrame operators: filters, generators, joins, aggregations, ranking,
frequent-itemset mining, association rules and approximate summaries."""
