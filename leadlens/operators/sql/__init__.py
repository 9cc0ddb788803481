"""Plain SQL definitions of the queries, used to test the DataFrame plans.

Each ``<name>.sql`` file continues the WITH list of ``feeds_prelude.sql``, which
stages the landed tables and defines the mart straight from its definition (a
range join to the calendar and ``count(DISTINCT ...)``). The text is DuckDB SQL
over the landed tables registered under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_CTE = re.compile(r"^(\w+) AS \($", re.MULTILINE)


def prelude() -> str:
    return (_HERE / "feeds_prelude.sql").read_text(encoding="utf-8").strip()


def prelude_over(suffix: str, listing_rows_sql: str, contact_rows_sql: str) -> str:
    """The prelude's definitions again, over other listing and contact rows.

    Every definition gets ``_<suffix>`` appended to its name, and the two landed row
    tables are replaced by the given queries, so one statement can hold, e.g., the
    mart over all rows and the mart over admitted rows side by side.
    """
    text = prelude()
    for name in _CTE.findall(text):
        text = re.sub(rf"\b{name}\b", f"{name}_{suffix}", text)
    text = text.replace("FROM listing_rows r", f"FROM ({listing_rows_sql}) r")
    return text.replace("FROM contact_rows r", f"FROM ({contact_rows_sql}) r")


# Rows of files whose delivery the gate accepted.
ADMITTED_FILES = (
    "SELECT f.file_id FROM delivery_files f JOIN gate_decisions g "
    "ON f.feed = g.feed AND f.source_code = g.source_code AND f.folder_date = g.folder_date WHERE g.accepted"
)
# Extra definitions some queries need, over other row sets than the landed tables.
EXTRA_DEFINITIONS = {
    "daily_batch_run": lambda: prelude_over(
        "admitted",
        f"SELECT * FROM listing_rows WHERE file_id IN ({ADMITTED_FILES})",
        f"SELECT * FROM contact_rows WHERE file_id IN ({ADMITTED_FILES})",
    ),
}


def definition_sql(name: str) -> str:
    """The complete statement for one query: the shared prelude, then its own part."""
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip()
    extra = EXTRA_DEFINITIONS.get(name)
    head = prelude() if extra is None else f"{prelude()},\n{extra()}"
    return f"WITH {head}\n{body}"


def available() -> list[str]:
    """Names of all queries with a SQL definition."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "feeds_prelude")
