"""Data lake maintenance: compaction, deduplication and data quality checks."""
