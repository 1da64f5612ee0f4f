"""Connectors: the topic, the raw archive and the serving tables.

Each connector is a Spark format name plus options. Kafka, JDBC and object
stores are used through Spark's own connectors when their jars are on the
class path; a folder of Parquet files in the topic's column layout stands in
for a topic where there is no broker.
"""
