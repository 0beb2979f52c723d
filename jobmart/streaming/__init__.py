"""Structured Streaming jobs over later deliveries."""

from jobmart.streaming.rescrape_stream import (
    read_daily_counts,
    read_delivery_stream,
    read_latest_versions,
    start_daily_counts,
    start_latest_versions,
    stream_to_raw,
)

__all__ = [
    "read_daily_counts",
    "read_delivery_stream",
    "read_latest_versions",
    "start_daily_counts",
    "start_latest_versions",
    "stream_to_raw",
]
