"""Writers: append, versioned snapshot replace, CSV export and the JSON archive."""

from .files import append_sink, csv_export, keyed_json_export
from .archive import archived_keys, json_archive, read_archive
from .snapshot import current_version, read_snapshot, replaced_versions, snapshot_replace

__all__ = ["append_sink", "archived_keys", "csv_export", "current_version", "json_archive", "keyed_json_export",
           "read_archive", "read_snapshot", "replaced_versions", "snapshot_replace"]
