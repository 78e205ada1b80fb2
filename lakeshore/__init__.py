"""lakeshore: batch and incremental data engineering on Spark DataFrames.

Every operator takes and returns ``pyspark.sql.DataFrame`` objects, so they
compose with ``df.transform`` and leave physical planning to Catalyst:

* ``lakeshore.sources``    readers and writers (files, landed text, JDBC, paged APIs)
* ``lakeshore.operators``  projections, joins, aggregates, reshaping, windows,
                           sorting, set operations, change processing, data
                           quality and table layout
* ``lakeshore.functions``  column expressions and user-code hooks
* ``lakeshore.streaming``  file-arrival ingestion and per-batch merges
* ``lakeshore.plans``      the banking-lakehouse jobs built from the above
"""

__version__ = "0.1.0"
