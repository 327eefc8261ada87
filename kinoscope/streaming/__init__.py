"""Continuous ingestion of delivered rating lines and incremental upkeep of tables."""
