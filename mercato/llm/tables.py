"""Reading corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercato.session import checkpoint_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The copy cuts the lineage, survives the loss of any executor, and has a known size, so Spark
    broadcasts it only when it is under the session's broadcast limit.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Remembered(dict):
    """What ``compute`` returned for each key in this task. Once that takes about ``limit`` bytes it is
    forgotten and begins again, as it is at the task's end: a Python worker outlives its tasks, and the
    next one needs the memory."""

    known: list[Remembered] = []

    def __init__(self, compute: Callable, limit: int = 64 << 20):
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0
        self.known.append(self)

    def __missing__(self, key):
        if self.held > self.limit:
            self.forget()
        value = self[key] = self.compute(key)
        self.held += sys.getsizeof(key) + sys.getsizeof(value) + 100  # and its place in the table
        return value

    def forget(self) -> None:
        self.clear()
        self.held = 0


def end_task() -> None:
    """Gives back what a Python worker no longer needs when a task is done."""
    for memory in Remembered.known:
        memory.forget()
    pa.default_memory_pool().release_unused()


def per_text(docs: DataFrame, work: Callable[[list[str | None]], Iterable[tuple]], fields: pa.Schema,
             columns: str, carry: Iterable[str] = ("doc_id",)) -> DataFrame:
    """What ``work`` returns for each ``text`` of ``docs``, after the columns named in ``carry``.

    ``fields`` and ``columns`` give the new columns' types to Arrow and to Spark. Carried columns
    pass through untouched, so null and very large ids stay as they are.
    """
    carry = list(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*work(batch["text"].to_pylist()))) or [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carry), *(pa.array(c, f.type) for c, f in zip(found, fields))],
                names=[*carry, *fields.names])
        end_task()

    docs = docs.select(*dict.fromkeys([*carry, "text"]))
    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in carry), *StructType.fromDDL(columns)]))
