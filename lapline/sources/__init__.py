"""Sources: the stored timing tables and the SQLite landing reader."""

from lapline.sources.tables import MissingTableError, TimingTables, read_table, timing_scan

__all__ = ["MissingTableError", "TimingTables", "read_table", "timing_scan"]
