"""Declared schemas and readers for the landed purchase-order ledger.

The raw ledger arrives with dates as text.  Readers declare every column,
fail early when one is missing and never infer types.  ``as_ledger`` parses
the dates (anything but a valid ``yyyy-MM-dd`` becomes null) and maps NaN
numbers to null, which is the form every check and analysis expects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.sources.csv_records import read_csv_text

# The 17 business columns of the source extract, in extract order.
LEDGER_COLUMNS = [
    "po_id", "po_line_id", "supplier_id", "supplier_name", "supplier_country",
    "item", "category", "business_unit", "order_date", "promised_date",
    "delivery_date", "quantity", "unit_price", "line_spend", "payment_terms",
    "contract_status", "quality_outcome",
]
DATE_COLUMNS = ["order_date", "promised_date", "delivery_date"]
LANDING_COLUMNS = ["record_seq", "batch_id", "loaded_at"]
EXTRACT_COLUMNS = [*LEDGER_COLUMNS, "record_seq"]

_STRING = T.StringType()
_DOUBLE = T.DoubleType()

RAW_SCHEMA = T.StructType(
    [T.StructField(c, _DOUBLE if c in ("quantity", "unit_price", "line_spend") else _STRING)
     for c in LEDGER_COLUMNS]
    + [
        T.StructField("record_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REGION_TIER_SCHEMA = T.StructType([
    T.StructField("country", _STRING),
    T.StructField("region_tier", _STRING),
])

PAYMENT_TERMS_SCHEMA = T.StructType([
    T.StructField("terms_code", _STRING),
    T.StructField("net_days", T.IntegerType()),
    T.StructField("discount_rate", _DOUBLE),
    T.StructField("discount_days", T.IntegerType()),
    T.StructField("description", _STRING),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario", _STRING),
    T.StructField("capture", _STRING),
    T.StructField("capture_rate", _DOUBLE),
    T.StructField("levers", T.ArrayType(_STRING)),
    T.StructField("premium_threshold", _DOUBLE),
])

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, path: str, schema: T.StructType, what: str, fmt: str | None) -> DataFrame:
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        df = spark.read.option("header", True).schema(schema).csv(path)
        return _conform(df, schema, what)
    return _conform(spark.read.format(fmt).load(path), schema, what)


def read_raw_ledger(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw landed ledger with the declared schema (Parquet, or CSV with header).

    A CSV extract without the landing columns gets them as nulls; those are
    needed only by the duplicate checks, which then fall back to file order.
    A number that cannot be read becomes null and fails the checks as missing.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
        for c in LANDING_COLUMNS:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None))
        if df.select("record_seq").schema[0].dataType == T.NullType():
            df = df.withColumn("record_seq", F.monotonically_increasing_id())
        return _conform(df, RAW_SCHEMA, "raw ledger")
    return _read(spark, path, RAW_SCHEMA, "raw ledger", fmt)


def _finite(c: str) -> Column:
    """A number from plain decimal text; anything else, infinite values included, is null."""
    value = F.when(F.col(c).rlike(_NUMBER), F.col(c).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """The ledger from CSV files with a header, one row per record, whatever its fields hold.

    Fields may be quoted and hold commas, doubled quotes and line breaks; text
    keeps its outer spaces and empty text is null.  A date or number that
    cannot be read is null, and ``bad_fields`` names its column.
    """
    text = read_csv_text(spark, path, EXTRACT_COLUMNS)
    text = text.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in EXTRACT_COLUMNS])
    parsed = {c: parse_date(c) for c in DATE_COLUMNS}
    parsed |= {c: _finite(c) for c in ("quantity", "unit_price", "line_spend")}
    parsed["record_seq"] = F.when(F.col("record_seq").rlike(r"^[+-]?[0-9]+$"), F.col("record_seq").try_cast("long"))
    bad = [F.when(F.col(c).isNotNull() & parsed[c].isNull(), F.lit(c)) for c in EXTRACT_COLUMNS if c in parsed]
    return text.select(*[parsed.get(c, F.col(c)).alias(c) for c in EXTRACT_COLUMNS],
                       F.array_compact(F.array(*bad)).alias("bad_fields"))


def read_region_tiers(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, REGION_TIER_SCHEMA, "region tiers", None)


def read_payment_terms(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PAYMENT_TERMS_SCHEMA, "payment terms", None)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SCENARIO_SCHEMA, "scenarios", None)


def parse_date(c: Column | str) -> Column:
    """A date from strict ``yyyy-MM-dd`` text; anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def _nan_to_null(name: str) -> Column:
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def as_ledger(df: DataFrame) -> DataFrame:
    """Coerce a raw table: parse its three dates and map NaN numbers to null.

    Columns already of date type are kept as they are.
    """
    types = dict(df.dtypes)
    cols = {}
    for c in DATE_COLUMNS:
        if c in types:
            cols[c] = F.col(c) if types[c] == "date" else parse_date(F.col(c).cast("string"))
    for c in ("quantity", "unit_price", "line_spend"):
        if c in types:
            cols[c] = _nan_to_null(c)
    return df.withColumns(cols)


@dataclass(frozen=True)
class LedgerInputs:
    """The raw ledger and the three parameter tables of one data folder."""

    raw: DataFrame
    region_tiers: DataFrame
    payment_terms: DataFrame
    scenarios: DataFrame


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``name.parquet`` or, where only that exists, ``name``, in whatever storage the folder lies."""
    def there(path: str) -> bool:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)

    file, folder = f"{data_dir}/{name}.parquet", f"{data_dir}/{name}"
    return folder if there(folder) and not there(file) else file


def load_inputs(spark: SparkSession, data_dir: str) -> LedgerInputs:
    """Read ``po_lines``, ``region_tiers``, ``payment_terms`` and ``scenarios``."""
    return LedgerInputs(
        raw=read_raw_ledger(spark, _table_path(spark, data_dir, "po_lines")),
        region_tiers=read_region_tiers(spark, _table_path(spark, data_dir, "region_tiers")),
        payment_terms=read_payment_terms(spark, _table_path(spark, data_dir, "payment_terms")),
        scenarios=read_scenarios(spark, _table_path(spark, data_dir, "scenarios")),
    )
