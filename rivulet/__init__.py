"""rivulet: keyed-log analytics on Spark.

Word counts, latest-value tables with deletes, running balances, point-in-time
enrichment, point-of-sale routing, event-time windows with late-data rules,
sessions, heartbeat verdicts and restart-safe outputs, written as plain
DataFrame functions that run in batch and, where it matters, under Structured
Streaming.

Subpackages:

* ``functions``  column expressions (tokenizers, JSON decoding, time parsing)
* ``sources``    reading keyed logs and feeds, typed and dynamic decoding
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  sinks and restartable streaming jobs
* ``plans``      ready-made jobs over a folder of log tables
"""

__version__ = "0.1.0"
