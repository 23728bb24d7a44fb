"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive hours or days late and must not be dropped, so there are no watermarks. Instead, each micro-batch is
merged into the affected partitions of a stored table. This keeps the state store bounded, and a batch replayed after a
restart is detected by its batch ID and not applied twice.

By default a job processes all available input, stops, and returns the stored result. Rerunning it with the same
``out_dir`` resumes from its checkpoint.
"""
