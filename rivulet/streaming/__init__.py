"""Structured Streaming sinks and restartable jobs.

Outputs here are written so that a replayed micro-batch changes nothing and
a reader never sees half of a batch:

* :class:`BatchTables` writes each micro-batch of one or more output tables
  into a fresh attempt folder and, after all of them are written, renames
  one commit marker into place. Readers only see committed attempts, one per
  batch id, and a batch id that is already committed is skipped. Nothing is
  ever deleted.
* :class:`UpsertTable` builds on it: each batch writes the changed keys and
  readers take the latest row per key, starting from a periodic snapshot.
"""
