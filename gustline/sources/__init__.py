"""Sources and sinks: CSV exports, the telemetry topic, tables and name mappings."""

from gustline.sources.csv import read_csv
from gustline.sources.mappings import load_mapping, mapping_of_kind, mapping_table
from gustline.sources.tables import preview, read_table, replace_partitions, table_path, write_table
from gustline.sources.topic import Topic, message_text, publish, replay

__all__ = [
    "Topic",
    "load_mapping",
    "mapping_of_kind",
    "mapping_table",
    "message_text",
    "preview",
    "publish",
    "read_csv",
    "read_table",
    "replace_partitions",
    "replay",
    "table_path",
    "write_table",
]
