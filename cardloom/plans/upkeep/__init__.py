"""Maintenance of daily partitions: compaction, mirroring and retention."""
