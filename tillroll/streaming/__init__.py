"""Streaming jobs. Each stores its output table and checkpoint under one folder and resumes from it.

The jobs do not use watermarks, because records may arrive months late and must still be processed.
State therefore grows with key cardinality and is stored on disk in RocksDB, off the executor heap.
"""
