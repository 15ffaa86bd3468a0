"""Versioned marketplace snapshots on shared storage.

A snapshot is a folder ``{root}/version={v}`` with one Parquet folder per table and a
``_complete`` marker table written last. Readers take the newest complete version, so a load
that stops half-way leaves the previous snapshot in force. Writes never touch earlier versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import checkpoint_dir

MARKER = "_complete"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_table(df: DataFrame, root: str, version: str, name: str, split_by: list[str] | None = None) -> DataFrame:
    """Write one table of a snapshot version and return it read back (lineage cut).

    With ``split_by`` the table gets a folder for each value of the first of these columns. Rows are dealt
    out by ranges of all of them, so a frequent value is written by several tasks and a rare one by one."""
    path = f"{version_path(root, version)}/{name}"
    if split_by:
        df.repartitionByRange(*split_by).write.mode("overwrite").partitionBy(split_by[0]).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_version() -> str:
    """A name for a new version; names sort by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]


MARKER_COLUMNS = "version string, completed_at string, tables string, base string, added string"


def mark_complete(spark: SparkSession, root: str, version: str, tables: list[str], base: str | None = None,
                  added: list[str] | None = None) -> None:
    """Record the version as complete; the last write of a snapshot. A version may rest on a ``base``: to
    the tables in ``added`` it only adds rows, and what it does not name is as in the base."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.createDataFrame([(version, now, ",".join(sorted(tables)), base, ",".join(sorted(added or [])))],
                          MARKER_COLUMNS).write.mode("overwrite").parquet(f"{version_path(root, version)}/{MARKER}")


def complete_versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, completed_at, tables, base, added) of every complete version under ``root``."""
    return spark.read.schema(MARKER_COLUMNS).parquet(f"{root.rstrip('/')}/version=*/{MARKER}")


def stored_table(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Table ``name`` as of ``version``, by default the latest, from all the versions that it rests on."""
    versions = {r["version"]: r for r in complete_versions(spark, root).collect()}  # one row per load
    at, parts = version or max(versions), []
    while at:
        row = versions[at]
        if name in row["tables"].split(",") or name in (row["added"] or "").split(","):
            parts.append(f"{version_path(root, at)}/{name}")
        if name in row["tables"].split(","):
            return spark.read.parquet(*parts)
        at = row["base"]
    raise ValueError(f"no table {name} in version {version} under {root}")


def read_table(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{version_path(root, version)}/{name}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    row = complete_versions(spark, root).agg(F.max("version")).first()
    return row[0] if row else None


def write_version(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str | None = None,
                  base: str | None = None, added: dict[str, DataFrame] | None = None,
                  split_by: list[str] | None = None) -> str:
    """Write ``tables`` as one new complete version under ``root`` (marker last); returns it. ``base`` and
    ``added``: see ``mark_complete``; ``split_by``: see ``write_table``."""
    version, added = version or new_version(), added or {}
    for name, df in {**tables, **added}.items():
        write_table(df, root, version, name, split_by)
    mark_complete(spark, root, version, list(tables), base, list(added))
    return version


def job_folder(spark: SparkSession, job: str) -> str:
    """A folder of the job's own in the shared checkpoint folder, so that jobs which rewrite different
    tables never hide each other's latest version."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}"


def publish(spark: SparkSession, job: str, tables: dict[str, DataFrame], out: str | None = None,
            split_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Write what ``job`` produced as one new complete version and return the tables read back.

    The version goes under ``out``, by default the job's own folder. ``split_by``: see ``write_table``.
    """
    out = out or job_folder(spark, job)
    version = write_version(spark, tables, out, split_by=split_by)
    return {name: read_table(spark, out, version, name) for name in tables}


def judged(spark: SparkSession, job: str, table: str, verdicts: DataFrame, out: str | None = None,
           number: Callable[[DataFrame], DataFrame] = lambda accepted: accepted) -> DataFrame:
    """Publish a feed's ``verdicts`` (``accepted``, ``rule``) as ``table``, its accepted rows passed
    through ``number``, and ``quarantine``, the others with their rule. Returns all verdicts; the
    feed is judged once."""
    checkpoint_dir(spark)
    verdicts = verdicts.checkpoint()
    publish(spark, job, {table: number(verdicts.filter("accepted").drop("accepted", "rule")),
                         "quarantine": verdicts.filter("not accepted")}, out)
    return verdicts
