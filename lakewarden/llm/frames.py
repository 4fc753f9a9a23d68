"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table

ROWS_AT_ONCE = 256


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``<root>/<name>.parquet``, a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by all executors and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    return write_table(df, work_dir(df.sparkSession, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Arrow batches in pieces of at most ``rows`` rows, so few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def kept_in_worker(key: str, make: Callable[[], Any]) -> Any:
    """``make()``, called once in each Python worker process; tasks that follow there get the same object."""
    kept = sys.modules.setdefault("_kept_in_worker", types.ModuleType("_kept_in_worker")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]
