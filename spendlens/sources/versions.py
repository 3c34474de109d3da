"""A folder of tables that change together, in one step.

Data files are written under fresh names and never changed.  A version is a
small JSON file that names the folders and the schema of every table; writing
it is the switch.  Readers take the newest version, so a run that stops halfway
leaves the tables as they were, and a running reader keeps the files it started
with.  Folders that no version names any more can be cleared by the storage's
own retention rules.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part_key"


@dataclass(frozen=True)
class Table:
    """A stored table: its schema and the folder of each part, by the part's name."""

    schema: T.StructType
    parts: dict[str, str]

    def read(self, spark: SparkSession, parts: list[str] | None = None) -> DataFrame:
        """All parts, or only those named."""
        paths = [path for name, path in self.parts.items() if parts is None or name in parts]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)


@dataclass(frozen=True)
class Version:
    """One state of the folder.  ``through`` is the last piece of input that it includes."""

    number: int = 0
    through: int | None = None
    tables: dict[str, Table] = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _names(spark: SparkSession, folder: str) -> list[str]:
    store, path = _files(spark, folder)
    return [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []


def latest(spark: SparkSession, folder: str) -> Version:
    """The newest version; number 0 with no tables where nothing was stored yet."""
    numbers = [int(name.removesuffix(".json")) for name in _names(spark, f"{folder}/versions") if name[0].isdigit()]
    if not numbers:
        return Version()
    text = spark.read.text(f"{folder}/versions/{max(numbers):08d}.json", wholetext=True).first().value
    stored = json.loads(text)
    return Version(max(numbers), stored["through"], {
        name: Table(T.StructType.fromJson(t["schema"]), t["parts"]) for name, t in stored["tables"].items()})


def store(df: DataFrame, folder: str, name: str, by: str | None = None) -> Table:
    """Write a table's data, one part per value of ``by``; no version has it yet."""
    spark, path = df.sparkSession, f"{folder}/data/{name}-{uuid.uuid4().hex[:12]}"
    if by is None:
        df.write.parquet(path)
        return Table(df.schema, {"all": path})
    keyed = df.withColumn(PART, F.coalesce(F.col(by).cast("string"), F.lit("none")))
    spark.sql(f"SELECT /*+ REBALANCE({PART}) */ * FROM {{keyed}}", keyed=keyed).write.partitionBy(PART).parquet(path)
    parts = [n.removeprefix(f"{PART}=") for n in _names(spark, path) if n.startswith(PART)]
    return Table(df.schema, {part: f"{path}/{PART}={part}" for part in parts})


def switch(spark: SparkSession, folder: str, version: Version) -> None:
    """Make ``version`` the newest one.

    Fails if its number exists, so of two writers that started from the same
    version one fails and loses nothing but its own run.
    """
    jvm = spark._jvm.org.apache.hadoop.fs
    files, draft = _files(spark, f"{folder}/versions/_{uuid.uuid4().hex}")
    content = json.dumps({"through": version.through, "tables": {
        name: {"schema": t.schema.jsonValue(), "parts": t.parts} for name, t in version.tables.items()}})
    out = files.create(draft, False)
    out.write(bytearray(content.encode()))
    out.close()
    target = jvm.Path(f"{folder}/versions/{version.number:08d}.json")
    none = spark._sc._gateway.new_array(getattr(jvm, "Options$Rename"), 0)
    jvm.FileContext.getFileContext(files.makeQualified(draft).toUri(), spark._jsc.hadoopConfiguration()).rename(
        files.makeQualified(draft), files.makeQualified(target), none)
