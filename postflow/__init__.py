"""postflow: batch and streaming processing of JSON post records on Spark.

Post records arrive as JSON bodies at an ingest endpoint, travel on a topic,
are archived raw, and are cleaned by one shared set of DataFrame transforms
into serving tables. Every job here is a Spark plan built from DataFrame
operations; the same cleaning code runs on batch and streaming DataFrames.

Subpackages:

* ``functions``  column expressions (count parsing, text cleanup, payload tests)
* ``operators``  DataFrame transforms (validate, encode, clean, number, dedupe,
  latest state, diffs, profiles)
* ``sources``    topic, archive and serving-table connectors
* ``streaming``  structured-streaming jobs and their sinks
* ``plans``      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
