"""Scalar column functions: symbols, keys, clocks and cell parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from .clock import (calendar_flags, fx_business_date, instant, local_to_utc, new_york_date,
                    new_york_stamp, run_stamp, utc_date, utc_to_local, wall_clock)
from .parse import rate_cell_value, rate_header_date
from .symbols import (archive_key, contract_key, contract_side, fx_currency, price_2dp,
                      ticker_clean, ticker_suffix)

__all__ = [
    "archive_key", "calendar_flags", "contract_key", "contract_side", "fx_business_date",
    "fx_currency", "instant", "local_to_utc", "new_york_date", "new_york_stamp", "price_2dp", "rate_cell_value",
    "rate_header_date", "run_stamp", "ticker_clean", "ticker_suffix", "utc_date",
    "utc_to_local", "wall_clock",
]
