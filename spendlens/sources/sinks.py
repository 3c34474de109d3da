"""Writers for result tables, the clean ledger and JSON documents."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: CSV that keeps outer spaces, quotes and line breaks of text.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
LISTING = "name string, format string, schema string, row_count long"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write one table; CSV gets a header row."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.options(**CSV)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_clean_ledger(L: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The clean ledger, partitioned by ``order_year`` for year pruning.

    Lines are brought together by year first, large years in several parts, so
    that each year has few files.
    """
    by_year = L.sparkSession.sql("SELECT /*+ REBALANCE(order_year) */ * FROM {L}", L=L)
    write_table(by_year, path, partition_by=["order_year"], mode=mode)


def write_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet",
                 mode: str = "errorifexists", at_once: int = 4, written: tuple[str, ...] = ()) -> dict[str, str]:
    """Write each named table under ``out_dir``; returns name -> path.

    Up to ``at_once`` tables are written at the same time.  Those in ``written``
    are in their place already and are only listed.  Last comes
    ``_tables``, a list of the tables with their schemas and row counts, from
    which ``read_tables`` restores all types, for CSV too.
    """
    out_dir = out_dir.rstrip("/")
    paths = {name: f"{out_dir}/{name}" for name in tables}
    with ThreadPoolExecutor(at_once) as pool:
        for done in [pool.submit(inheritable_thread_target(lambda n=name, df=df: write_table(df, paths[n], fmt, mode=mode)))
                     for name, df in tables.items() if name not in written]:
            done.result()
    if tables:
        spark = next(iter(tables.values())).sparkSession
        rows = [(name, fmt, df.schema.json(), _read(spark, paths[name], fmt, df.schema).count()) for name, df in tables.items()]
        write_json_document(spark.createDataFrame(rows, LISTING), f"{out_dir}/_tables", mode)
    return paths


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.format(fmt).schema(schema)
    return (reader.options(**CSV, multiLine=True) if fmt == "csv" else reader).load(path)


def read_tables(spark: SparkSession, out_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables that ``write_tables`` wrote under ``out_dir``, or those named, with the types they had."""
    out_dir = out_dir.rstrip("/")
    listed = {r["name"]: r for r in spark.read.schema(LISTING).json(f"{out_dir}/_tables").collect()}
    return {n: _read(spark, f"{out_dir}/{n}", listed[n]["format"], T.StructType.fromJson(json.loads(listed[n]["schema"])))
            for n in (listed if names is None else names)}


def write_json_document(doc: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-row frame of nested columns as a single JSON document."""
    doc.coalesce(1).write.mode(mode).json(path)
