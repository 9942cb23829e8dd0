"""Training-data operators: filters, deduplication, mixing and sharding of text.

Every operator takes and returns DataFrames. ``jobs`` holds the named jobs
that read a folder of tables and return one result each.
"""
