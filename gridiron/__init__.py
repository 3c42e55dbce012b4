"""gridiron: college-football analytics as composable Spark DataFrame jobs.

Layout:

* ``sources``   - reading landed tables (Parquet, JSON) and writing datasets.
* ``functions`` - small Column-level helpers (filters, ranks, text parsing).
* ``operators`` - DataFrame -> DataFrame transformations (labelling plays,
  keeping the latest landing, flattening nested box scores, ...).
* ``plans``     - complete jobs of the form ``job(spark, root, **params)``
  that read the tables under a dataset root and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the landing and live jobs.
"""

__version__ = "0.1.0"
