"""Structured Streaming versions of the jobs.

Each function returns a configured ``DataStreamWriter``; the caller sets the trigger and starts
the query. Checkpoints are stored with the output, so a restarted job resumes where it stopped.
Writes are idempotent, so Spark can safely replay a micro-batch after a crash.
"""
