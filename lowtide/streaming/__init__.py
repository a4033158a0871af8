"""Incremental Structured Streaming jobs. Each returns its stored result once all available input is processed.

A job reads new files from the input tables and persists its results and state in the ``Store`` at ``output``. Rerunning
it with the same ``output`` resumes where it stopped. ``files_per_batch`` limits the size of a micro-batch, and
``poll_seconds`` keeps the job running instead of exiting once it has caught up.

Most state is stored in tables rather than in stateful Python functions. Micro-batches therefore run the same operators
as the batch jobs, inside the JVM and with partial aggregation, and the last rows are emitted without waiting for a watermark.
"""
