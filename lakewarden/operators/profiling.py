"""Schema profiles of sampled files, in one job for all formats.

Each chosen sample becomes one row with an ordered ``columns`` array; the
per-column tables are that array exploded.  CSV is parsed with JVM string
functions; JSON and Parquet footers go through pandas UDFs that only see
rows of their own format (the format filter runs before the Python stage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden import FILE_KEY, SAMPLE_KEY
from lakewarden.functions.csvtext import bind, split_fields, text_lines, vote_type
from lakewarden.functions.hashing import hex32
from lakewarden.functions.profilers import json_profile_udf, parquet_profile_udf
from lakewarden.functions.text import decode_utf8, format_of, is_blank, last_segment, trim_ws
from lakewarden.operators.ordered import previous_values
from lakewarden.session import work_dir
from lakewarden.sources.sinks import write_table
from lakewarden.sources.tables import read_table

COLUMN = T.StructType([
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("sample_values", T.ArrayType(T.StringType())),
])


def chosen_samples(samples: DataFrame) -> DataFrame:
    """One sample per scan and file: non-empty ones first, then greatest sampled_at, then the smallest bytes.

    Groups are (scan, file), so even a file sampled in every scan spreads
    over many small groups.
    """
    w = Window.partitionBy(*SAMPLE_KEY).orderBy(
        F.coalesce(F.length("sample") > 0, F.lit(False)).desc(), F.col("sampled_at").desc(), F.col("sample").asc_nulls_last())
    picked = samples.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return picked.withColumn("format", format_of(last_segment(F.col("full_path"))))


def _nonempty(df: DataFrame) -> DataFrame:
    return df.where(F.col("sample").isNotNull() & (F.length("sample") > 0))


def _csv_columns(header, rows):
    """Header names, trimmed sample values and voted types of a CSV sample's columns."""

    def column(name, i):
        ordinal = (i + 1).cast("int")
        values = F.transform(
            F.filter(F.transform(rows, lambda r: F.try_element_at(r, ordinal)), lambda v: v.isNotNull()), trim_ws
        )
        clean = trim_ws(name)
        return bind(values, lambda vs: F.struct(
            ordinal.alias("ordinal"),
            F.when(clean == "", F.concat(F.lit("column_"), ordinal.cast("string"))).otherwise(clean).alias("name"),
            vote_type(vs).alias("type"),
            F.lit(True).alias("nullable"),
            vs.alias("sample_values"),
        ))

    return F.transform(header, column)


def _document_columns(columns):
    """Columns found by a document reader, numbered from 1, without sample values."""
    return F.transform(columns, lambda c, i: F.struct(
        (i + 1).cast("int").alias("ordinal"), c["name"].alias("name"), c["type"].alias("type"),
        c["nullable"].alias("nullable"), F.lit(None).cast("array<string>").alias("sample_values"),
    ))


def profiled_samples(samples: DataFrame) -> DataFrame:
    """Every chosen sample with its format, ordered columns and a failure flag.

    The samples are read and ordered once; each format's reader sees only its
    own samples and gets nulls for the others.  Other formats, null or empty
    samples get no columns; failures never stop the job.
    """
    full = F.length("sample") > 0
    d = chosen_samples(samples)
    d = d.withColumn("_lines", F.when((F.col("format") == "csv") & full, text_lines(F.col("sample"))))
    d = d.withColumn("_header", F.when(F.size("_lines") > 0, split_fields(F.get(F.col("_lines"), 0))))
    d = d.withColumn("_rows", F.transform(F.slice("_lines", 2, 2), split_fields))
    d = d.withColumn("_json", json_profile_udf(F.when((F.col("format") == "json") & full, decode_utf8(F.col("sample")))))
    d = d.withColumn("_parquet", parquet_profile_udf(F.when(F.col("format") == "parquet", F.col("sample"))))
    columns = F.coalesce(
        _csv_columns(F.col("_header"), F.col("_rows")), _document_columns(F.col("_json.columns")),
        _document_columns(F.col("_parquet.columns")), F.array().cast(T.ArrayType(COLUMN)))
    unreadable = ~F.coalesce(F.col("_json.ok"), F.col("_parquet.ok"), F.lit(True))
    return d.select(
        *SAMPLE_KEY, "sampled_at", "format", "sample", "error", columns.alias("columns"),
        (~is_blank(F.col("error")) | F.col("sample").isNull() | unreadable).alias("failed"),
        F.col("_parquet.num_rows").alias("num_rows"),
        F.when(F.col("_lines").isNotNull(), F.size("_rows")).cast("int").alias("sample_rows"),
    )


def profile_columns(profiles: DataFrame, formats: tuple[str, ...] | None = None) -> DataFrame:
    """One row per profiled column (sample key and ordinal)."""
    d = profiles if formats is None else profiles.where(F.col("format").isin(*formats))
    return d.select(*SAMPLE_KEY, "format", "num_rows", "sample_rows", F.inline("columns"))


def profile_csv(samples: DataFrame) -> DataFrame:
    cols = profile_columns(profiled_samples(samples), ("csv",))
    return cols.select(*SAMPLE_KEY, "ordinal", "name", "type", "sample_values", "sample_rows")


def profile_json(samples: DataFrame) -> DataFrame:
    cols = profile_columns(profiled_samples(samples), ("json",))
    return cols.select(*SAMPLE_KEY, "ordinal", "name", "type", "nullable")


def profile_parquet(samples: DataFrame) -> DataFrame:
    cols = profile_columns(profiled_samples(samples), ("parquet",))
    return cols.select(*SAMPLE_KEY, "ordinal", "name", "type", "nullable", "num_rows")


def profile_files(samples: DataFrame) -> DataFrame:
    """Per sample: format, column count and whether reading or parsing failed."""
    p = profiled_samples(samples)
    return p.select(*SAMPLE_KEY, "format", F.size("columns").cast("int").alias("num_columns"), "failed")


def infer_column_types(samples: DataFrame) -> DataFrame:
    """Type every CSV header column by an 80% vote over all data lines of its sample."""
    d = _nonempty(chosen_samples(samples).where(F.col("format") == "csv"))
    d = d.withColumn("_lines", text_lines(F.col("sample")))
    d = d.where(F.size("_lines") > 0).select(
        *SAMPLE_KEY,
        split_fields(F.get(F.col("_lines"), 0)).alias("_header"),
        F.transform(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(1))), split_fields).alias("_rows"),
        F.size("_lines").alias("_n"),
    ).withColumn("_rows", F.when(F.col("_n") > 1, F.col("_rows")).otherwise(F.array().cast("array<array<string>>")))
    d = d.select(*SAMPLE_KEY, "_rows", F.posexplode("_header").alias("_pos", "_name"))
    ordinal = (F.col("_pos") + 1).cast("int")
    values = F.filter(
        F.transform(F.col("_rows"), lambda r: trim_ws(F.try_element_at(r, ordinal))),
        lambda v: v.isNotNull() & (v != ""),
    )
    voted = bind(values, lambda vs: F.struct(vote_type(vs).alias("type"), F.size(vs).cast("bigint").alias("value_count")))
    d = d.select(*SAMPLE_KEY, ordinal.alias("ordinal"), voted.alias("_v"))
    return d.select(*SAMPLE_KEY, "ordinal", F.col("_v.type").alias("type"), F.col("_v.value_count").alias("value_count"))


def schema_fingerprints(profiles: DataFrame) -> DataFrame:
    """A 32-hex hash of each sample's ordered (name, type, nullable) list."""
    d = profiles.where(F.size("columns") > 0)
    structure = F.to_json(F.transform("columns", lambda c: F.array(c["name"], c["type"], c["nullable"].cast("string"))))
    return d.select(*SAMPLE_KEY, hex32(structure).alias("schema_hash"), F.size("columns").cast("int").alias("num_columns"))


def _layout(profiles: DataFrame) -> DataFrame:
    d = profiles.where(F.col("format").isin("csv", "json") & (F.size("columns") > 0))
    return d.withColumn("layout", F.transform("columns", lambda c: F.concat(c["name"], F.lit(":"), c["type"])))


def schema_drift(profiles: DataFrame) -> DataFrame:
    """Files whose (name, type) layout changed between successive samples."""
    d = _layout(profiles).select(*FILE_KEY, "scan_id", "layout")
    bucket = F.floor(F.col("scan_id") / F.lit(1024))
    d = previous_values(d, FILE_KEY, ["scan_id"], ["layout"], bucket)
    d = d.withColumn("_diff", F.col("_has_prev") & (F.col("layout") != F.col("prev_layout")))
    agg = d.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if("_diff").alias("changes"),
        F.min(F.when(F.col("_diff"), F.col("scan_id"))).alias("first_changed_scan"),
    )
    return agg.where(F.col("changes") >= 1)


def schema_families(profiles: DataFrame) -> DataFrame:
    """Distinct layouts of each file's latest profiled sample, with file and account counts."""
    d = _layout(profiles)
    latest = d.groupBy(*FILE_KEY).agg(F.max_by("layout", "scan_id").alias("layout"))
    return latest.groupBy("layout").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("account").alias("accounts")
    )


def column_name_index(profiles: DataFrame) -> DataFrame:
    """Every CSV or JSON column name with its file count, sample count and formats."""
    cols = profile_columns(profiles, ("csv", "json")).select(*SAMPLE_KEY, "format", "name")
    per_sample = cols.select(*SAMPLE_KEY, "format", "name").distinct()
    per_file = per_sample.select(*FILE_KEY, "name").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("files"))
    rest = per_sample.groupBy("name").agg(
        F.count(F.lit(1)).alias("samples"), F.array_sort(F.collect_set("format")).alias("formats")
    )
    return per_file.join(rest, "name").select("name", "files", "samples", "formats")


def sample_fingerprints(samples: DataFrame) -> DataFrame:
    """SHA-256 (32 hex) and length of each chosen sample's bytes."""
    c = chosen_samples(samples)
    return c.select(
        *SAMPLE_KEY,
        F.when(F.col("sample").isNotNull(), hex32(F.col("sample"))).alias("sample_hash"),
        F.coalesce(F.length("sample"), F.lit(0)).cast("bigint").alias("sample_bytes"),
    )


def sample_errors(samples: DataFrame) -> DataFrame:
    """Failed reads per account and trimmed error message."""
    d = samples.where(~is_blank(F.col("error"))).withColumn("error", trim_ws(F.col("error")))
    return d.groupBy("account", "error").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct(*[F.col(c) for c in FILE_KEY]).alias("files")
    )


def latest_contents(samples: DataFrame) -> DataFrame:
    """The SHA-256 of each file's latest non-empty sample as ``content_hash``.

    It is found in two combinable steps (best per scan and file, then
    ``max_by`` over scans), so a file sampled in every scan never lands whole
    in one window.
    """
    d = samples.where(F.col("sample").isNotNull() & (F.length("sample") > 0))
    per_scan = Window.partitionBy(*SAMPLE_KEY).orderBy(
        F.coalesce(F.length("sample") > 0, F.lit(False)).desc(), F.col("sampled_at").desc(), F.col("sample").asc())
    d = d.withColumn("_rn", F.row_number().over(per_scan)).where(F.col("_rn") == 1)
    return d.groupBy(*FILE_KEY).agg(F.max_by(F.sha2("sample", 256), F.struct("scan_id", "sampled_at")).alias("content_hash"))


def duplicate_content_files(samples: DataFrame) -> DataFrame:
    """Groups of two or more files whose latest non-empty samples are byte-identical.

    Groups are keyed by the full SHA-256 of the bytes, not the bytes
    themselves, to keep the shuffle small.
    """
    latest = latest_contents(samples).withColumnRenamed("content_hash", "_h")
    groups = latest.groupBy("_h").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_list(F.concat_ws("/", "account", "container", "full_path"))).alias("paths"),
    )
    return groups.where(F.col("files") >= 2).select(F.substring("_h", 1, 32).alias("sample_hash"), "files", "paths")


# ---- jobs over a table folder -------------------------------------------------

def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_samples")


def profile_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_csv(_samples(spark, root))


def profile_json_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_json(_samples(spark, root))


def profile_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_parquet(_samples(spark, root))


def profile_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile every sample, write the per-file column table, return per-file results."""
    p = profiled_samples(_samples(spark, root)).drop("sample")
    stored = write_table(p, work_dir(spark, "profiles"))
    return stored.select(*SAMPLE_KEY, "format", F.size("columns").cast("int").alias("num_columns"), "failed")


def infer_column_types_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_column_types(_samples(spark, root))


def schema_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_fingerprints(profiled_samples(_samples(spark, root)))


def schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift(profiled_samples(_samples(spark, root)))


def schema_families_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_families(profiled_samples(_samples(spark, root)))


def column_name_index_job(spark: SparkSession, root: str) -> DataFrame:
    return column_name_index(profiled_samples(_samples(spark, root)))


def sample_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_fingerprints(_samples(spark, root))


def sample_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_errors(_samples(spark, root))


def duplicate_content_files_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_content_files(_samples(spark, root))
