"""Scans of landed vendor data: symbol lists, lookups, payloads, messages, pages."""
from .payloads import QUOTE_FIELDS, vendor_feed_scan
from .sql import jdbc_table_scan, sql_table_scan
from .tagged import TAG_NAMES, tagged_message_decode

__all__ = [
    "QUOTE_FIELDS", "TAG_NAMES",
    "jdbc_table_scan", "sql_table_scan", "tagged_message_decode",
    "vendor_feed_scan",
]
