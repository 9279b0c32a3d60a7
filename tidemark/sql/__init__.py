"""DuckDB SQL that states what each ready-made run returns.

One ``<query>.sql`` file per run in ``tidemark.runs``, written against the
landed tables as views under their own names.  Files in ``with_text/`` also
call ``article_text(html)``, the plain-Python text rule the tests register
with DuckDB, so they are not part of the plain-SQL set.  ``${NAME}`` placeholders are
filled with the run clock constants of ``tidemark.runs`` so that the SQL and
the Spark run use the same parameters.  The tests compare each run with its
SQL; queries whose result SQL cannot state (HTML text extraction, JSON
documents) have no file and are tested against plain-Python versions.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_HERE = Path(__file__).parent


def _parameters() -> dict[str, str]:
    from .. import runs
    return {k: str(v) for k, v in vars(runs).items()
            if k.isupper() and isinstance(v, (str, int, float))}


def result_sql(name: str, folder: str = "") -> str:
    """The SQL of one query with its run parameters filled in."""
    text = (_HERE / folder / f"{name}.sql").read_text(encoding="utf-8")
    return Template(text).substitute(_parameters())


def result_sql_all() -> dict[str, str]:
    """Every query that has SQL, by name."""
    return {p.stem: result_sql(p.stem) for p in sorted(_HERE.glob("*.sql"))}


def text_sql_all() -> dict[str, str]:
    """The queries whose SQL needs the ``article_text`` function, by name."""
    return {p.stem: result_sql(p.stem, "with_text") for p in sorted((_HERE / "with_text").glob("*.sql"))}
