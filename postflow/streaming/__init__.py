"""Structured-streaming jobs over the topic.

The stateless cleaning transforms and the feature aggregates of
``postflow.operators`` are applied to streaming DataFrames unchanged; this
package adds the sinks, checkpoints and triggers around them.
"""
