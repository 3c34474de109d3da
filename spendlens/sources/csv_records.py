"""CSV files whose quoted fields may hold line breaks, read in splits.

Where a split begins inside a quoted field only follows from the text before it.
Each line therefore tells how it ends if it begins outside and if it begins
inside a quoted field.  The lines of a split combine to the same two answers,
and so do the splits of a file, one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.session import cut_lineage

OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_LAST_FIELD_OPEN = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+"{_QUOTED}'
# Lines that end inside a quoted field, by where they begin.
_OPEN_FROM_OUTSIDE = rf"^{_LAST_FIELD_OPEN}\z"
_OPEN_FROM_INSIDE = rf'^{_QUOTED}(?:"[^,]*+,{_LAST_FIELD_OPEN})?+\z'


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All fields as text, one row per record; every file begins with a header of ``columns``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    broken = spark.read.text(path).agg(F.max(F.col("value").rlike(_OPEN_FROM_OUTSIDE))).first()[0]
    if not broken:
        return spark.read.options(header=True, enforceSchema=False, **OPTIONS).schema(schema).csv(path)
    records = _records(spark, path)
    fields = F.from_csv("record", schema.simpleString()[len("struct<"):-1].replace(":", " "), {**OPTIONS, "multiLine": "true"})
    rows = records.select("header", fields.alias("r"))
    headers = rows.where("header").select("r.*").distinct().collect()
    if any([*h] != columns for h in headers):
        raise ValueError(f"the CSV header is not {columns}")
    return rows.where("NOT header").select("r.*")


def _inside(begins: Column | int, window) -> Column:
    """Whether the text through the current row ends inside a quoted field (1 or 0), from ``out`` and ``ins`` of the rows in ``window``.

    The last row that ends alike wherever it begins decides, with the rows after it that end otherwise than they begin.
    """
    turns = F.coalesce(F.sum("turns").over(window), F.lit(0))
    fixed = F.last(F.when(F.col("out") == F.col("ins"), F.col("out") - F.col("turned")), ignorenulls=True).over(window)
    return F.pmod(F.coalesce(fixed, F.lit(begins) if isinstance(begins, int) else begins) + turns, F.lit(2))


def _with_turns(rows: DataFrame, through) -> DataFrame:
    rows = rows.withColumn("turns", ((F.col("out") == 1) & (F.col("ins") == 0)).cast("int"))
    return rows.withColumn("turned", F.sum("turns").over(through))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Each record's text (``record``) and whether it is its file's first (``header``)."""
    lines = cut_lineage(spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").rlike(_OPEN_FROM_OUTSIDE).cast("int").alias("out"),
        F.col("value").rlike(_OPEN_FROM_INSIDE).cast("int").alias("ins")), "csv-lines")
    in_split = Window.partitionBy("file", "split").orderBy("line")
    through, before = (in_split.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    lines = _with_turns(lines, through).withColumns({f"from_{b}": _inside(b, before) for b in (0, 1)} | {f"to_{b}": _inside(b, through) for b in (0, 1)})

    in_file = Window.partitionBy("file").orderBy("split")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(
        F.max_by("to_0", "line").alias("out"), F.max_by("to_1", "line").alias("ins"),
        *[F.max(F.when(F.col(f"from_{b}") == 0, F.col("line"))).alias(f"last_{b}") for b in (0, 1)])
    splits = _with_turns(splits, in_file.rowsBetween(Window.unboundedPreceding, 0)).withColumn("begins", _inside(0, earlier))
    splits = splits.withColumn("last", F.when(F.col("begins") == 0, F.col("last_0")).otherwise(F.col("last_1")))
    splits = cut_lineage(splits.select("file", "split", "begins", F.last("last", ignorenulls=True).over(earlier).alias("carried")), "csv-splits")

    begins = F.col("begins") == 0
    placed = lines.join(splits, ["file", "split"]).select(
        "file", "split", "line", "value", "carried", F.when(begins, F.col("from_0")).otherwise(F.col("from_1")).alias("from"),
        F.when(begins, F.col("to_0")).otherwise(F.col("to_1")).alias("to"))
    start = F.last(F.when(F.col("from") == 0, F.col("line")), ignorenulls=True).over(through)
    placed = placed.withColumns({"start": F.coalesce(start, "carried"), "header": (F.col("split") == 0) & (F.row_number().over(in_split) == 1)})
    whole = (F.col("from") == 0) & (F.col("to") == 0)
    parts = F.array_sort(F.collect_list(F.struct("split", "line", "value")))
    joined = placed.where(~whole).groupBy("file", "start").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"), F.max("header").alias("header"))
    records = placed.where(whole).select(F.col("value").alias("record"), "header").unionByName(joined.select("record", "header"))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")
