"""Structured Streaming jobs that read reports, requests and CSV exports from landing directories.

Rows may be duplicated or arrive arbitrarily late, so no job sets a watermark, which would drop late
rows and evict old state. State is kept on disk in Spark's RocksDB state store. Immutable results
are written through Spark's exactly-once file sink. Results that late rows can change are appended
as revisions (see ``roadgauge.sources.revisions``).
"""
