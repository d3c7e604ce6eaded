"""Readers and writers: Parquet tables, CSV panels, the observation log, CSV export."""

from panelkit.sources.csv import export_csv, read_log_csv, read_panel_csv
from panelkit.sources.tables import LOG_SCHEMA, read_log, read_table

__all__ = ["LOG_SCHEMA", "export_csv", "read_log", "read_log_csv", "read_panel_csv", "read_table"]
