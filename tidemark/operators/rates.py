"""Daily interest-rate tables: cells by position, labels, parsing and the wide table.

A rate page holds a table with id ``h15table``: 38 body rows whose labels
are fixed by position, and a few date columns.  Heading rows and provisional
(``*``-marked) columns are dropped; the remaining 30 series become columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rate_cell_value, rate_header_date
from ..sources.html import explode_cells, table_row_count, table_rows

# The 38 row labels of the rate table, in row order (heading rows included).
RATE_INSTRUMENTS = (
    "Federal_funds", "CP", "NF", "CP_NF_1_month", "CP_NF_2_month", "CP_NF_3_month", "Fi",
    "CP_Fi_1_month", "CP_Fi_2_month", "CP_Fi_3_month", "Bank_prime_loan", "DPCREDIT", "U.S.",
    "TBill", "TBill_4_week", "TBill_3_month", "TBill_6_month", "TBill_1_year", "TBond", "Nominal",
    "TBond_1_month", "TBond_3_month", "TBond_6_month", "TBond_1_year", "TBond_2_year",
    "TBond_3_year", "TBond_5_year", "TBond_7_year", "TBond_10_year", "TBond_20_year",
    "TBond_30_year", "Inflation", "5YTIISNK", "7YTIISNK", "10YTIINK", "20YTIINK", "30YTIINK",
    "Inf_average",
)
# Zero-based positions of the heading rows, which carry no values.
HEADING_ROWS = (1, 2, 6, 12, 13, 18, 19, 31)
RATE_SERIES = tuple(name for i, name in enumerate(RATE_INSTRUMENTS) if i not in HEADING_ROWS)
LABEL_HEADER = "Instruments"


def rate_pages(pages: DataFrame, prefix: str) -> DataFrame:
    """Pages whose url starts with the rate site's prefix."""
    return pages.where(F.col("url").startswith(prefix))


def split_by_row_count(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rate tables with exactly 38 body rows, and the pages rejected for another count.

    The row count is taken per page before any explode, so no shuffle is
    needed to check it.
    """
    rows = table_rows(pages)
    n = F.size("rows")
    accepted = rows.where(n == len(RATE_INSTRUMENTS))
    rejected = rows.where(n != len(RATE_INSTRUMENTS)).select("url", "fetched_at", n.alias("row_count"))
    return accepted, rejected


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Pages without a rate table of exactly 38 body rows, a missing table or text included."""
    return pages.where(~F.coalesce(table_row_count(F.col("html")) == len(RATE_INSTRUMENTS), F.lit(False)))


def _labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(enumerate(RATE_INSTRUMENTS)), "row_pos int, instrument string")


def rate_label_attach(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Name each body row of accepted tables by position: ``(labelled, rejected)``."""
    accepted, rejected = split_by_row_count(pages)
    rows = accepted.select("url", "fetched_at", F.posexplode("rows").alias("row_pos", "__row"))
    labels = F.broadcast(_labels(pages.sparkSession))
    labelled = (rows.withColumn("row_pos", F.col("row_pos").cast("int"))
                .join(labels, "row_pos").select("url", "fetched_at", "row_pos", "instrument"))
    return labelled, rejected


def rate_cells(pages: DataFrame) -> DataFrame:
    """Cells of accepted tables: ``url, fetched_at, row_pos, col_header, cell``."""
    accepted, _ = split_by_row_count(pages)
    return explode_cells(accepted)


def rate_cell_filter(cells: DataFrame) -> DataFrame:
    """Drop heading rows, the label column and ``*``-marked date columns; cells without a header stay."""
    header = F.coalesce("col_header", F.lit(""))
    return cells.where(~F.col("row_pos").isin(list(HEADING_ROWS)) & (header != LABEL_HEADER) & ~header.contains("*"))


def rate_cell_parse(cells: DataFrame) -> DataFrame:
    """Column headers as dates and cells as doubles ('n.a.' and bad text are null)."""
    return cells.select("url", "fetched_at", "row_pos",
                        rate_header_date(F.col("col_header")).alias("Date"),
                        rate_cell_value(F.col("cell")).alias("value"))


def rates_pivot(parsed: DataFrame, stored_max=None, keys: tuple[str, ...] = ("Date",)) -> DataFrame:
    """One row per date (or per ``keys``) with the 30 series as double columns.

    A date on several pages takes the value of the most recently fetched
    page.  This is one aggregation keyed by date with one conditional
    aggregate per series (what ``pivot`` does with a fixed value list).
    """
    names = F.element_at(F.array(*[F.lit(n) for n in RATE_INSTRUMENTS]), F.col("row_pos") + 1)
    cells = parsed.where(F.col("Date").isNotNull()).withColumn("instrument", names)
    if stored_max is not None:
        cells = cells.where(F.col("Date") > F.lit(stored_max).cast("date"))
    aggs = [F.max(F.when(F.col("instrument") == name, F.struct("fetched_at", "value")))["value"]
            .alias(name) for name in RATE_SERIES]
    return cells.groupBy(*keys).agg(*aggs)


def us_rates(pages: DataFrame, prefix: str, stored_max=None) -> tuple[DataFrame, DataFrame]:
    """New dates of the wide rates table and the pages rejected for their row count."""
    chosen = rate_pages(pages, prefix)
    _, rejected = split_by_row_count(chosen)
    wide = rates_pivot(rate_cell_parse(rate_cell_filter(rate_cells(chosen))), stored_max)
    return wide, rejected


def rows_after_mark(rows: DataFrame, date_col: str, mark) -> DataFrame:
    """Rows strictly after a stored maximum date; a null mark keeps all rows."""
    if mark is None:
        return rows
    return rows.where(F.col(date_col) > F.lit(mark).cast("date"))


def rows_after_watermark(source: DataFrame, target: DataFrame, date_col: str,
                         target_col: str | None = None) -> DataFrame:
    """Source rows strictly after the target's table-wide maximum date.

    The maximum is a one-row aggregate broadcast to the source; an empty
    target (null maximum) keeps every row.
    """
    mark = target.agg(F.max(target_col or date_col).alias("__mark"))
    return (source.crossJoin(F.broadcast(mark))
            .where(F.col("__mark").isNull() | (F.col(date_col) > F.col("__mark")))
            .drop("__mark"))
