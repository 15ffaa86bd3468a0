"""Reference SQL (DuckDB dialect) for the key audits, used to test the Spark jobs.

Text keys are folded as in ``sales_sql.TEXT_KEY``; feeds are views under their own names.
"""

from mercato.plans.integrity import FOREIGN_KEYS, KEY_SEPARATOR, UNIQUE_AUDITED
from mercato.sources.feeds import KEYS


def _repeats(table: str) -> str:
    cols = KEYS[table]
    part = ", ".join(f"tk({c})" for c in cols)
    value = f" || '{KEY_SEPARATOR}' || ".join(cols)
    return (
        f"SELECT '{table}' AS table_name, ingest_seq, {value} AS key_value, first_seq FROM ("
        f"SELECT *, min(ingest_seq) OVER (PARTITION BY {part}) AS first_seq "
        f"FROM (SELECT DISTINCT ON (ingest_seq) * FROM {table})) WHERE ingest_seq <> first_seq"
    )


# Rows repeating an earlier row's business key, per keyed feed with an arrival column.
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_repeats(t) for t in UNIQUE_AUDITED if t != "categories")


def _orphans(child: str, ccols: list[str], parent: str, pcols: list[str]) -> str:
    rows = f"(SELECT DISTINCT ON (ingest_seq) * FROM {child})" if child != "categories" else child
    value = f" || '{KEY_SEPARATOR}' || ".join(f"c.{c}" for c in ccols)
    present = " AND ".join(f"c.{c} IS NOT NULL" for c in ccols)
    match = " AND ".join(f"tk(p.{pc}) = tk(c.{cc})" for cc, pc in zip(ccols, pcols))
    return (
        f"SELECT '{child}' AS child_table, '{','.join(ccols)}' AS child_column, {value} AS missing_value, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {rows} c WHERE {present} "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match}) GROUP BY 1, 2, 3"
    )


# Child values with no parent row, per declared relation.
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_orphans(*fk) for fk in FOREIGN_KEYS)
