"""Structured Streaming sources and checkpointed sinks."""

from gustline.streaming.sinks import append_stream, folded_stream, run_to_end, snapshot_stream
from gustline.streaming.sources import stream_files, stream_table, subscribe

__all__ = ["append_stream", "folded_stream", "run_to_end", "snapshot_stream", "stream_files", "stream_table", "subscribe"]
