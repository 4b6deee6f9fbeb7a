"""Structured Streaming loads and running aggregates over a landing folder."""

from playlog.streaming.ingest import (
    ingest_stream,
    landed_page_stream,
    read_hourly_plays,
    stream_high_water_marks,
    stream_hourly_plays,
)

__all__ = ["ingest_stream", "landed_page_stream", "read_hourly_plays", "stream_high_water_marks", "stream_hourly_plays"]
