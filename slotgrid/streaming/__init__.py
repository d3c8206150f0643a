"""Structured Streaming versions of the reports, which update incrementally instead of polling.

Late data is never dropped, so no stream uses a watermark, and results do not depend on batch
boundaries, arrival order or restarts. Without a watermark Spark never evicts state, so executors
keep only report-sized aggregates in memory. State that grows with the input is stored in RocksDB
or in sorted Parquet tables, from which each micro-batch reads only the data it affects.
"""
