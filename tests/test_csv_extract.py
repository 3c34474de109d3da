"""Loading a CSV extract whose fields are partly unreadable (made-up rows)."""

import csv
import datetime
import random

import pytest
from pyspark.sql import functions as F

from spendlens.sources.ledger import EXTRACT_COLUMNS, read_csv_extract


def test_bad_fields_are_named_and_text_is_kept(spark, tmp_path):
    row = dict.fromkeys(EXTRACT_COLUMNS, "")
    rows = [
        row | {"supplier_name": '" A, ""B""\nö \\ "', "order_date": "2024-02-29", "quantity": "1.5E3", "record_seq": "1"},
        row | {"order_date": "2023-02-29", "delivery_date": "soon", "quantity": "12 pcs", "unit_price": "NaN",
               "line_spend": "1e999", "record_seq": "2"},
    ]
    text = "\n".join([",".join(EXTRACT_COLUMNS), *[",".join(r.values()) for r in rows]])
    (tmp_path / "extract.csv").write_text(text + "\n", encoding="utf-8")
    good, bad = read_csv_extract(spark, str(tmp_path)).orderBy("record_seq").collect()
    assert good.supplier_name == ' A, "B"\nö \\ ' and good.item is None
    assert (good.order_date, good.quantity, good.bad_fields) == (datetime.date(2024, 2, 29), 1500.0, [])
    assert bad.bad_fields == ["order_date", "delivery_date", "quantity", "unit_price", "line_spend"]
    assert bad.order_date is None and bad.quantity is None


@pytest.mark.parametrize("pieces", [["a", " ", '"', ",", "ö"], ["a", '"', ",", "\n", "\r\n", '"\n', '",\n']])
def test_one_large_file_is_read_by_several_tasks(spark, tmp_path, pieces):
    """Splits may begin anywhere, also within quoted line breaks (made-up text)."""
    rng = random.Random(5)
    rows = [{c: "".join(rng.choices(pieces, k=rng.randint(0, 6))) for c in EXTRACT_COLUMNS} |
            dict.fromkeys(["order_date", "promised_date", "delivery_date", "quantity", "unit_price", "line_spend"], "") |
            {"record_seq": str(i)} for i in range(300)]
    rows[7]["item"] = "x\n" * 3000
    if "\n" not in pieces:
        rows[7]["item"] = "x"
    with open(tmp_path / "extract.csv", "w", encoding="utf-8", newline="") as f:
        out = csv.DictWriter(f, EXTRACT_COLUMNS, lineterminator="\n")
        out.writeheader()
        out.writerows(rows)
    small = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        got = read_csv_extract(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert len({r.task for r in got}) > 1
    texts = ["po_id", "supplier_name", "item", "quality_outcome"]
    assert sorted((r.record_seq, *[r[c] or "" for c in texts]) for r in got) == [
        (int(r["record_seq"]), *[r[c] for c in texts]) for r in rows]


def test_a_quote_within_plain_text_opens_nothing(spark, tmp_path):
    row = dict.fromkeys(EXTRACT_COLUMNS, "")
    rows = [row | {"item": 'pipe 5" long', "record_seq": "1"}, row | {"item": '"two\nlines"', "record_seq": "2"}]
    (tmp_path / "extract.csv").write_text("\n".join([",".join(EXTRACT_COLUMNS), *[",".join(r.values()) for r in rows]]))
    assert [r.item for r in read_csv_extract(spark, str(tmp_path)).orderBy("record_seq").collect()] == ['pipe 5" long', "two\nlines"]
