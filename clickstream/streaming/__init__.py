"""Structured Streaming versions of the loading and running-total jobs.

Streams read files appended to a folder. Progress and aggregation state live
in a checkpoint folder, so a stopped job resumes after its last committed
batch without losing or recounting rows:

* row outputs (loaded lines, new unregistered names) go to Spark's file
  sink, which commits each batch exactly once through its metadata log;
* running totals keep their state in the state store and, after each
  batch, write the keys that changed to a new folder under
  ``<output>/batch_id=<n>``. A batch replayed after a restart writes the
  same totals again, so ``running_totals``, which reads the latest value
  of every key, is unaffected; nothing is overwritten or removed.
"""
