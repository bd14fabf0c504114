"""itemsight: Spark-native cohort analysis, itemset mining and grouped ranking.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``itemsight.sources``   readers for the expression, patient, movie, rating and
  itemset tables (Parquet with declared schemas) and for their delimited text forms;
* ``itemsight.functions`` column expressions (id trimming, token splitting, set
  algebra on array columns, exact number formatting);
* ``itemsight.operators`` filters, generators, joins, aggregations, ranking,
  frequent-itemset mining and association rules;
* ``itemsight.sinks``     text writers for counts, itemsets, rules and top lists;
* ``itemsight.plans``     end-to-end jobs that read a folder of tables;
* ``itemsight.streaming`` incremental versions of the cohort and rating jobs.
"""

__version__ = "0.1.0"
