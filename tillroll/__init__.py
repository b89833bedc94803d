"""tillroll: Spark jobs for one retail shop's sales transactions.

The package ingests transaction records from CSV extracts, message topics and
a document store, reports on them (daily sales, product revenue, top customers,
average order value, order status, the latest arrivals), and trains, saves and
applies MLlib models (customer segments, revenue regression, payment-method
classification and product recommendations), in batch and on streams.

Layout:

- ``schema``: the 30-field transaction record and its wire and normalised types.
- ``functions``: column expressions (lenient parsing, JSON codec, formatting).
- ``sources``: readers and writers for CSV, topics, the store and JSON exports.
- ``operators``: DataFrame-to-DataFrame cleaning, filters, reports, joins, indexes.
- ``streaming``: Structured Streaming ingest, live reports and stream scoring.
- ``ml``: MLlib pipelines, metrics and the recommender.
- ``plans``: ready-made jobs of ``(spark, tables_dir)`` that read the shop's
  tables from one folder and return a result DataFrame.
- ``cli``: runs one ready-made job from the command line.
"""

__version__ = "0.1.0"
