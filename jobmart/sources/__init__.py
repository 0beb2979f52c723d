"""Readers, writers and resumable loads."""

from jobmart.sources.files import read_csv_inferred, read_csv_text, read_table
from jobmart.sources.sinks import load_raw, publish_table, publish_view, read_layer, work_dir

__all__ = [
    "load_raw",
    "publish_table",
    "publish_view",
    "read_csv_inferred",
    "read_csv_text",
    "read_layer",
    "read_table",
    "work_dir",
]
