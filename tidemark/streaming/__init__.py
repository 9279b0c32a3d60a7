"""Structured Streaming forms of the polling jobs.

Each stream reads landed files with the file source and hands every
micro-batch to a ``foreachBatch`` function that runs the same DataFrame
operators as the batch jobs.  A micro-batch writes only its own folder (or
its own pinned snapshot version), so a batch replayed after a failure
overwrites its earlier attempt instead of adding to it, and the checkpoint
lets a stopped stream resume where it left off.
"""

from .archive import news_archive_stream, read_news_archive
from .bars import incremental_bars_stream, read_stream_bars
from .common import LANDED_SCHEMAS, run_available_now
from .snapshots import quote_snapshot_stream, read_stream_snapshot

__all__ = [
    "LANDED_SCHEMAS", "incremental_bars_stream", "news_archive_stream", "quote_snapshot_stream",
    "read_news_archive", "read_stream_bars", "read_stream_snapshot", "run_available_now",
]
