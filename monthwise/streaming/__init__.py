"""Structured Streaming jobs that update results incrementally.

Suppliers restate months or years of history, so these jobs accept arbitrarily late data and use no
watermarks. Their state is one small row per key, held in RocksDB or in a persisted table.
"""
