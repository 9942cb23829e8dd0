"""Structured Streaming jobs: ingest ratings, train per micro-batch, score queries.

Every job reads a file stream with an explicit schema and writes through
``foreachBatch`` with a checkpoint location, so offsets survive restarts.
``foreachBatch`` is at-least-once; each job makes its writes idempotent per
micro-batch id (versioned tables committed last), so a replayed batch
changes nothing.
"""
