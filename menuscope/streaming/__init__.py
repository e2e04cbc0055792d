"""Structured Streaming versions of the listing jobs.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint under the shared store, and writes exactly once: either through
Spark's file sink (whose commit log hides files of unfinished batches) or,
for jobs that update keyed results, through ``foreachBatch`` writes into a
folder named after the batch id, which a replayed batch simply overwrites.
A stopped job restarted on the same checkpoint resumes where it stopped,
with no record lost or repeated.
"""
