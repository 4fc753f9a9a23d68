"""How sensitivity spreads to copies, and how much of the stored bytes is confidential."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewarden import FILE_KEY
from lakewarden.operators.datasets import latest_layouts, path_pattern
from lakewarden.operators.inventory import latest_inventory
from lakewarden.operators.profiling import latest_contents, profiled_samples
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table
from lakewarden.sources.tables import read_table

# From most to least sensitive.
LABELS = ["Confidential", "Restricted", "Internal"]
DRAWS = 400
SEED = 7
FILES_IN_PART = 100_000


# ---- labels that follow copies ------------------------------------------------

def _settled(links: DataFrame, out: str) -> DataFrame:
    """The smallest ``best`` that each ``dataset`` reaches over shared contents.

    ``links`` has the distinct pairs of a dataset and a content with the smallest value of their files.
    Each round hands values on from datasets to contents and back, until no value changes.
    """
    now, last, turn = links, None, 0
    while True:
        for side in ("content_hash", "dataset"):
            least = now.groupBy(side).agg(F.min("best").alias("_least"))
            now = now.join(least, side).select("dataset", "content_hash", F.col("_least").alias("best"))
        now = write_table(now, f"{out}/round-{turn}")
        seen = now.agg(F.sum(F.xxhash64("dataset", "content_hash", "best").cast("decimal(38,0)"))).first()[0]
        if seen == last:
            return now.groupBy("dataset").agg(F.min("best").alias("best"))
        last, turn = seen, turn + 1


def sensitivity_spread(files: DataFrame) -> DataFrame:
    """Every file with the most sensitive label among itself and all files it is linked with, and where that comes from.

    ``files`` has the file key, ``own`` (the file's own label) and
    ``content_hash`` (null if unknown).  Files are linked if their content is equal or if they
    belong to one dataset (their paths differ only in numbers), over any
    number of links.  ``origin`` is the file itself if its own label is as
    sensitive, else the first such file by its text.  Labels travel
    between datasets and contents, not files, so large groups of copies cost little.
    """
    out = work_dir(files.sparkSession, "sensitivity")
    order = F.array_position(F.array(*map(F.lit, LABELS)), F.col("own"))
    text = F.concat_ws("/", *FILE_KEY)
    dataset = F.to_json(F.struct("storage_type", "account", "container", path_pattern(F.col("full_path")).alias("pattern")))
    marked = write_table(files.select(
        *FILE_KEY, "own", dataset.alias("dataset"), F.coalesce("content_hash", F.concat(F.lit("none "), dataset)).alias("content_hash"),
        F.struct(order.alias("order"), text.alias("origin")).alias("best")), f"{out}/files")
    links = marked.groupBy("dataset", "content_hash").agg(F.min("best").alias("best"))
    best = _settled(links, out).select("dataset", F.col("best").alias("reached"))
    label = F.get(F.array(*map(F.lit, LABELS)), (F.col("reached.order") - 1).cast("int"))
    itself = F.col("reached.order") == F.col("best.order")
    return marked.join(best, "dataset").select(
        *FILE_KEY, "own", label.alias("label"), F.when(itself, F.col("best.origin")).otherwise(F.col("reached.origin")).alias("origin"))


# ---- an estimate from few files -----------------------------------------------

def drawn_files(files: DataFrame, draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """Files drawn ``draws`` times per storage type, each time with a chance in proportion to ``size``; ``times`` says how often.

    A draw is a byte of all stored ones.  The bytes are summed for parts of about
    100,000 files; only those sums reach the driver, and only parts that a draw
    falls into are searched for its file.
    """
    spark = files.sparkSession
    parts = max(1, files.count() // FILES_IN_PART)
    split = files.where("size > 0").withColumn("part", F.pmod(F.xxhash64(*FILE_KEY), F.lit(parts)))
    sums = split.groupBy("storage_type", "part").agg(F.sum("size").alias("size")).orderBy("storage_type", "part").collect()
    chosen = []
    for storage_type in sorted({r.storage_type for r in sums}):
        own = [r for r in sums if r.storage_type == storage_type]
        rng, total = random.Random(f"{seed} {storage_type}"), sum(r.size for r in own)
        places, before = sorted(rng.randrange(total) for _ in range(draws)), 0
        for r in own:
            while places and places[0] < before + r.size:
                chosen.append((storage_type, r.part, places.pop(0) - before))
            before += r.size
    drawn = spark.createDataFrame(chosen, "storage_type string, part bigint, byte bigint")
    in_part = Window.partitionBy("storage_type", "part").orderBy(*[F.col(c) for c in FILE_KEY])
    held = split.join(drawn.select("storage_type", "part").distinct(), ["storage_type", "part"], "left_semi").withColumn("_end", F.sum("size").over(in_part))
    hit = (F.col("byte") < F.col("_end")) & (F.col("byte") >= F.col("_end") - F.col("size"))
    return held.join(drawn, ["storage_type", "part"]).where(hit).groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("times"))


def sensitive_share_estimate(listings: DataFrame, samples: DataFrame, draws: int = DRAWS, seed: int = SEED, doubt: float = 0.01) -> DataFrame:
    """Which share of the stored bytes lies in confidential files, per storage type, from at most ``draws`` profiled files.

    Files are drawn with a chance in proportion to their size, so the share of
    draws that hit a confidential file estimates the share of bytes.  By
    Hoeffding's inequality the true share lies between ``low`` and ``high`` but for a
    chance of ``doubt``, whatever the files are like.
    """
    spark = listings.sparkSession
    keys = samples.select(*FILE_KEY).distinct()
    files = write_table(latest_inventory(listings).select(*FILE_KEY, "size").join(keys, FILE_KEY), work_dir(spark, "sampled-files"))
    drawn = write_table(drawn_files(files, draws, seed), work_dir(spark, "drawn-files"))
    layouts = latest_layouts(profiled_samples(samples.join(drawn, FILE_KEY, "left_semi")))
    judged = drawn.join(layouts.select(*FILE_KEY, (F.col("classification") == "Confidential").alias("_secret")), FILE_KEY, "left")
    found = judged.groupBy("storage_type").agg(F.count(F.lit(1)).alias("profiled"), (F.sum(F.when(F.col("_secret"), F.col("times")).otherwise(0)) / draws).alias("share"))
    totals = files.groupBy("storage_type").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    error = math.sqrt(math.log(2 / doubt) / (2 * draws))
    share = F.coalesce("share", F.lit(0.0))
    bound = F.when(F.col("bytes") > 0, error).otherwise(0.0)
    return totals.join(found, "storage_type", "left").select(
        "storage_type", "files", "bytes", F.coalesce("profiled", F.lit(0)).alias("profiled"), share.alias("share"),
        F.greatest(share - bound, F.lit(0.0)).alias("low"), F.least(share + bound, F.lit(1.0)).alias("high"))


# ---- jobs over a table folder -------------------------------------------------

def sensitivity_spread_job(spark: SparkSession, root: str) -> DataFrame:
    samples = read_table(spark, root, "file_samples")
    own = latest_layouts(profiled_samples(samples)).select(*FILE_KEY, F.col("classification").alias("own"))
    files = samples.select(*FILE_KEY).distinct().join(own, FILE_KEY, "left").join(latest_contents(samples), FILE_KEY, "left")
    return sensitivity_spread(files.withColumn("own", F.coalesce("own", F.lit("Internal"))))


def sensitive_share_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return sensitive_share_estimate(read_table(spark, root, "listings"), read_table(spark, root, "file_samples"))
