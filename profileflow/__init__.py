"""profileflow: a Spark engine for ingesting user profiles.

It lands profile documents fetched over HTTP, checks and flattens them, publishes
them to a message topic and loads the topic into a keyed table with Structured
Streaming. Transforms are plain DataFrame functions made of Spark built-ins, so
the same code runs in batch and in streaming.
"""

__version__ = "0.1.0"
