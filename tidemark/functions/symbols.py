"""Symbol text, contract keys and two-decimal price text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character a hand-typed ticker line can carry, including
# Unicode spaces such as no-break space.
_WHITE_SPACE = r"(?U)[\s\x1c-\x1f]"


def ticker_suffix(symbol: Column) -> Column:
    """Exchange suffix: the text after the last '.', null without a dot."""
    return F.when(symbol.contains("."), F.substring_index(symbol, ".", -1))


def fx_currency(ticker: Column) -> Column:
    """Currency code of an FX ticker such as 'JPY=X': the text before the first '='."""
    return F.substring_index(ticker, "=", 1)


def ticker_clean(symbol: Column) -> Column:
    """Remove every white-space character and upper-case; blank text becomes null."""
    cleaned = F.upper(F.regexp_replace(symbol, _WHITE_SPACE, ""))
    return F.when(cleaned != "", cleaned)


def price_2dp(x: Column) -> Column:
    """Two-decimal text of a double, rounded half-even on its exact binary value.

    ``format_number`` formats the double itself (2.675 is stored as
    2.67499..., so it gives '2.67'), unlike ``round``, which first goes
    through a decimal.  Grouping commas are removed.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def contract_side(pnc: Column) -> Column:
    """Option side of a booked position: 'P' only for exactly 'P', else 'C'."""
    return F.when(pnc == "P", F.lit("P")).otherwise(F.lit("C"))


def contract_key(symbol: Column, side: Column, strike: Column, expiration: Column) -> Column:
    """Contract key text such as 'SYM-P-111.00-2024-10-18'."""
    return F.concat_ws("-", symbol, side, price_2dp(strike),
                       F.date_format(expiration, "yyyy-MM-dd"))


def archive_key(kind: Column | str, source: Column | str, run_date: Column,
                ticker: Column, name: Column) -> Column:
    """Relative archive path ``kind/source/yyyy-MM-dd/ticker/name.json``."""
    kind_c = F.lit(kind) if isinstance(kind, str) else kind
    source_c = F.lit(source) if isinstance(source, str) else source
    return F.concat_ws("/", kind_c, source_c, F.date_format(run_date, "yyyy-MM-dd"), ticker,
                       F.concat(name, F.lit(".json")))
