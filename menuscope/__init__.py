"""menuscope: profile, segment and search catalogues of restaurant listings on Spark.

The package is a set of DataFrame-in, DataFrame-out building blocks:

* ``functions`` - column expressions (number parsing, trimming, list splitting).
* ``sources``   - readers for listing tables and scraped CSV files, and the
  table store that jobs write their outputs to.
* ``operators`` - cleaning, unnesting, profiling, features, clustering,
  silhouette, cluster reports and similarity lookups.
* ``plans``     - end-to-end batch jobs taking ``(spark, tables_dir)``.
* ``streaming`` - the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
