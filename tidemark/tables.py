"""Reading the landed tables of a market-data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import join_path

LANDED_TABLES = (
    "tickers", "exchange_zones", "bar_feed", "option_chains", "option_positions",
    "quote_polls", "tagged_messages", "news_feed", "web_pages", "statement_cells",
    "fx_bars", "factor_rows",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table ``<base>/<name>.parquet``."""
    if name not in LANDED_TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(join_path(base, f"{name}.parquet"))
