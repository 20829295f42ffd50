"""Structured Streaming versions of the loaders and the access audit.

Every stream reads a raw table with its declared schema, keeps its progress
in a checkpoint folder and writes each micro-batch idempotently: a batch's
output goes to a folder named by the batch id and is replaced if the batch
is replayed after a failure, so a restart neither loses nor repeats rows.
"""
