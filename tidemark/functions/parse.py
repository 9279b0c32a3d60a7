"""Parsing of text cells from vendor tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_cell_value(cell: Column) -> Column:
    """A rate cell as a double; 'n.a.', empty or unparsable text is null."""
    return F.when(cell != "n.a.", cell.try_cast("double"))


def rate_header_date(header: Column) -> Column:
    """A rate-table column header such as '2025 Jan 6' as a date; other text is null."""
    return F.try_to_date(header, "yyyy MMM d")
