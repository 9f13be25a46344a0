"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file in this folder computes one query over the stored
tables (registered as views under their table names).  Two shared parts are
substituted into them: ``{scored_fact}`` (or ``{scored_fact:RELATION}`` for
raw rows held in another relation) is the CTE chain of ``scored_fact.cte.sql``
(raw rows to the scored fact, ending in a relation named ``fact``), and ``{summary:KEYS:SOURCE}`` is the metric list of
``summary_metrics.part.sql`` grouped by KEYS over SOURCE.  Queries whose
output holds the transaction key text are not listed: that text is Spark's
own.
"""

from __future__ import annotations

import re
from importlib import resources

_SUMMARY = re.compile(r"\{summary:([^:}]+):([^}]+)\}")


def _part(name: str) -> str:
    return resources.files("cardrisk.plans").joinpath(name).read_text()


def expand(sql: str) -> str:
    """Substitute the shared parts into a query's SQL text."""
    sql = re.sub(
        r"\{scored_fact(?::([a-z_]+))?\}",
        lambda m: _part("scored_fact.cte.sql").strip().replace("{raw}", m.group(1) or "card_txn_raw"),
        sql,
    )
    summary = _part("summary_metrics.part.sql")
    return _SUMMARY.sub(lambda m: summary.replace("{keys}", m.group(1)).replace("{source}", m.group(2)), sql)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, read from the ``.sql`` files beside this module."""
    out = {}
    for entry in resources.files("cardrisk.plans").iterdir():
        name = entry.name
        if name.endswith(".sql") and not name.endswith((".cte.sql", ".part.sql", ".keyless.sql")):
            out[name[: -len(".sql")]] = expand(entry.read_text())
    return dict(sorted(out.items()))


def keyless_reference_sql() -> dict[str, tuple[list[str], str]]:
    """Query name -> (columns left out, DuckDB SQL) for per-transaction queries.

    These queries output the transaction key, whose text is Spark's own; the
    SQL states every other column.  Its first line names the left-out
    columns (``-- without: a, b``), which also covers values that depend on
    how ties are broken.
    """
    out = {}
    for entry in resources.files("cardrisk.plans").iterdir():
        name = entry.name
        if name.endswith(".keyless.sql"):
            text = entry.read_text()
            first = text.splitlines()[0]
            dropped = [c.strip() for c in first.split(":", 1)[1].split(",")]
            out[name[: -len(".keyless.sql")]] = (dropped, expand(text))
    return dict(sorted(out.items()))
