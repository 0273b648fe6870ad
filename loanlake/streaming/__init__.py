"""Structured Streaming jobs.

Each job is a class configured with its output locations. ``start`` takes the input stream and
returns the running query, and ``read`` returns the stored result. Checkpoints are stored alongside
the output, so a restarted job resumes where it left off. Micro-batch writes are idempotent.
"""
