"""Structured Streaming jobs that keep stored tables up to date.

Messages can arrive days late and must not be dropped, so no job sets a watermark. State is kept in
RocksDB or in stored tables instead of on the heap.
"""
