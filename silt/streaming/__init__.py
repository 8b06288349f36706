"""Structured Streaming versions of the lake jobs.

Each stream runs ``foreachBatch`` with a checkpoint, so a restart resumes after the last
committed batch, and a replayed batch replaces its own attempt.  Results that a merge can bring
up to date, such as newest profiles, are merged with the current rows of the groups that a batch
touches.  Others, such as distinct counts, need the events themselves: a batch logs its rows by
date and recomputes the dates it touched.  Late and repeated rows therefore count exactly once,
whenever they arrive; no watermark drops anything, and state lives in files, not in executor
memory.
"""
