"""Streaming jobs that incrementally update stored tables as new input files arrive.

A job's checkpoint and tables share one directory in `store`, from which it resumes on restart. Each
micro-batch reads the table snapshots preceding its batch ID and commits under that ID. Replays are
therefore idempotent: a batch computes the same rows and commits them only once.
"""
