"""Streaming jobs that incrementally update a table as files arrive.

Each job takes streaming DataFrames, processes all available input and stops. When restarted with
the same checkpoint directory, it reads only new data. Writes are idempotent, so a batch that is
replayed because the job stopped just before the checkpoint commit has no effect.
"""
