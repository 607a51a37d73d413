"""Structured Streaming jobs over landed records arriving as files.

Every job keeps its progress in a checkpoint under the shared folder and
writes each micro-batch's output under `batch_id=<n>`, replacing that folder
when a batch is replayed after a failure; a restart therefore resumes from
the saved offsets without losing or repeating rows.
"""
