"""Files that were moved or renamed between two listings of the storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden import FILE_KEY
from lakewarden.functions.text import last_segment
from lakewarden.operators.ordered import position_in_group
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table


def _one_to_one(gone: DataFrame, new: DataFrame, alike: list[str]) -> DataFrame:
    """Pair the files of both sides that agree in ``alike``, first with first, by container and path."""
    order = [F.col("container"), F.col("full_path")]
    left = position_in_group(gone, alike, order, "_place").select(*alike, "_place", *[F.col(c).alias(f"_{c}") for c in FILE_KEY])
    right = position_in_group(new, alike, order, "_place").select(*alike, "_place", *[F.col(c).alias(f"_new_{c}") for c in FILE_KEY])
    return left.join(right, [*alike, "_place"]).select(
        *[F.col(f"_{c}").alias(c) for c in FILE_KEY], *[F.col(f"_new_{c}").alias(f"new_{c}") for c in FILE_KEY])


def moved_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per moved file: its old key, its new key (``new_`` columns) and whether it was ``renamed``.

    Both sides have the file key and ``content_hash``, null for files without
    content.  A file that is gone and a new one with the same content in the same account are
    taken for one file.  Where several have the same content, those that keep
    their name are paired first, then the rest, each time in the order of
    container and path.  No key is used twice; files left over are no moves.
    The order within a group of copies is found by a distributed sort, so one content may fill most of the storage.
    """
    known = [*FILE_KEY, "content_hash"]
    out = work_dir(before.sparkSession, "moved_files")
    gone = before.select(*known).join(after.select(*FILE_KEY), FILE_KEY, "left_anti").where("content_hash is not null")
    new = after.select(*known).join(before.select(*FILE_KEY), FILE_KEY, "left_anti").where("content_hash is not null")
    gone, new = (
        write_table(side.distinct().withColumn("_name", last_segment(F.col("full_path"))), f"{out}/{name}")
        for side, name in ((gone, "gone"), (new, "new")))
    content = ["storage_type", "account", "content_hash"]
    same_name = write_table(_one_to_one(gone, new, [*content, "_name"]), f"{out}/same-name")
    rest = _one_to_one(
        gone.join(same_name, FILE_KEY, "left_anti"),
        new.join(same_name.select(*[F.col(f"new_{c}").alias(c) for c in FILE_KEY]), FILE_KEY, "left_anti"), content)
    renamed = last_segment(F.col("full_path")) != last_segment(F.col("new_full_path"))
    return same_name.union(rest).withColumn("renamed", renamed)
