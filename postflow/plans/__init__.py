"""End-to-end jobs over a folder of input tables.

Every job is a function ``job(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``), runs the
transforms of ``postflow`` as one Spark plan, writes side outputs where the
job has them, and returns its result DataFrame lazily.

Modules:

* ``records``   parsing, cleaning and feature aggregates over the topic
* ``ingest``    validation, encoding and publishing of ingest requests
* ``archive``   archiving, scanning and refreshing from the raw archive
* ``state``     deduplication, latest state, merges, audits and progress
* ``streams``   structured-streaming versions of the loads and aggregates
"""
