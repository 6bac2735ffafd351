"""Structured Streaming jobs with exactly-once semantics across restarts.

No job sets a watermark, because ratings and their redeliveries can arrive years late and must
still be counted exactly once. State therefore grows with the number of events; the session from
``starweigh.session`` uses the RocksDB state store.
"""
