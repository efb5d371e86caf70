"""Retail warehouse and market-basket analytics on Spark.

The package turns raw retail order lines into a cleaned "silver" table, a star
schema, per-order baskets and itemsets, and mines frequent patterns and
association rules from them.  Everything is expressed with the DataFrame,
Structured Streaming and MLlib APIs so that Catalyst plans the work and it
scales out with the cluster.

Layout:

* ``functions``  -- column expressions (order-number cleaning, month keys,
  hashes, price-text parsing, bounded subset expansion).
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``sources``    -- readers and writers (CSV, Parquet, views, clustered writes).
* ``plans``      -- ready-to-run jobs of ``(spark, root)`` that read the tables
  under ``root`` and return a DataFrame.
* ``streaming``  -- incremental and streaming maintenance of derived tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
