"""vinledger: a Spark-native trade ledger for a wine and spirits trading desk.

The library turns rotated service logs, a nested product catalog and a
market-price feed into a priced trade ledger, and reports on it.  Every job is
a plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst plans, prunes and pushes down the work and it scales out with the
cluster.

Layout:

* ``sources``   -- readers for the input tables and raw files, with declared schemas
* ``functions`` -- column expressions: patterns, text clean-up, calendar keys
* ``operators`` -- reusable relational building blocks (log stitching, as-of
  join, skew-safe running sums, ordered prefix scans, ranking)
* ``plans``     -- the jobs themselves: entries, trades, ledger, reports, ...
* ``sinks``     -- CSV and text writers that round-trip without loss
* ``streaming`` -- incremental and streaming versions of the ledger jobs
* ``jobs``      -- one entry point per job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
