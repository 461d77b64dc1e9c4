"""The cleaning recipe against its reference SQL, CSV and delivery round
trips, and the streaming jobs against their batch counterparts when the
input arrives as several deliveries with a restart in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casement import session
from casement.functions.columns import parse_unsigned_decimal
from casement.operators import cleaning
from casement.plans import cleaned_table
from casement.plans import listing_quality_sql as lsql
from casement.sources import delivery
from casement.sources.tables import LISTINGS_SCHEMA
from conftest import assert_rows_match, compare_with_sql, duck, scale_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_listings_matches_sql(spark, scale):
    base = scale_dir(scale)
    compare_with_sql(cleaned_table.clean_listings(spark, base), duck(base), lsql.CLEAN_LISTINGS_SQL)


def test_csv_export_reads_back_exactly(spark):
    base = scale_dir("odd")
    cleaned = cleaned_table.clean_listings(spark, base)
    back = cleaned_table.csv_export(spark, base)
    assert back.schema == cleaned.schema
    assert_rows_match([tuple(r) for r in back.collect()], [tuple(r) for r in cleaned.collect()], rel=0, abs_tol=0)


def test_csv_keeps_awkward_text(spark):
    # made-up text for the test: commas, quotes, line breaks and empty text
    rows = [(1, 'a, "quoted"\nsecond line'), (2, ""), (3, None), (4, "  spaced  ")]
    df = spark.createDataFrame(rows, "id long, remarks string")
    target = os.path.join(scratch(), "out")
    delivery.write_csv(df, target)
    back = delivery.read_csv(spark, target, df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_ingest_csv_with_bad_fields_and_existing_target(spark):
    folder = scratch()
    src = os.path.join(folder, "delivery.csv")
    header = ",".join(LISTINGS_SCHEMA.fieldNames())
    # made-up delivery rows for the test: a bad number, NaN and empty fields
    good = "7,Ashcombe,detached,one_storey,6, 5 ,1990,800.0,1500,2,3,2.0,0.0,0.0,NaN,normal,,250000,2021-01-01T00:00:00.000000Z,2021-01-02T00:00:00.000000Z,nice"
    bad = "8,Ashcombe ,detached,one_storey,six,x,1990,,1500,2,3,2.0,0.0,0.0,9000.0,normal,paved,250000,2021-01-01T00:00:00.000000Z,2021-01-02T00:00:00.000000Z,"
    with open(src, "w") as fh:
        fh.write(header + "\n" + good + "\n" + bad + "\n" + good + "\n")
    target = os.path.join(folder, "table")
    out = delivery.ingest(spark, src, target, LISTINGS_SCHEMA, "csv").orderBy("listing_id").collect()
    assert len(out) == 3
    assert out[0]["overall_cond"] == " 5 " and out[0]["lot_area"] is None and out[0]["alley"] is None
    assert out[2]["overall_qual"] is None and out[2]["district"] == "Ashcombe " and out[2]["total_bsmt_sf"] is None
    with open(src, "w") as fh:
        fh.write(header + "\n" + good + "\n")
    again = delivery.ingest(spark, src, target, LISTINGS_SCHEMA, "csv")
    assert again.count() == 3


def _deliveries(spark, base: str, name: str, order: str, parts: int) -> str:
    """Split a table into several files in arrival order (test input)."""
    folder = os.path.join(scratch(), name)
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"d{p:03d}"))
    return folder + "/d*"


def test_csv_scan_infers_types(spark):
    folder = scratch()
    src = os.path.join(folder, "t.csv")
    # made-up rows for the test
    with open(src, "w") as fh:
        fh.write("id,price,label,score\n1,100,a,0.5\n2,,b,NaN\n3,300,,1.5\n")
    df = delivery.csv_scan(spark, src)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "int", "string", "double"]
    rows = df.orderBy("id").collect()
    assert rows[1]["price"] is None and rows[1]["score"] is None and rows[2]["label"] is None


def test_condition_text_needs_plain_digits(spark):
    # made-up condition texts
    texts = {" 7 ": 7.0, "5.0": 5.0, "10.": None, "-3": None, ".5": None, "1d": None, "\uff17": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["v"] for r in df.select("t", parse_unsigned_decimal(df["t"]).alias("v")).collect()} == texts


def test_unfinished_output_is_passed_over(spark, tmp_path):
    from casement.session import finished_run, input_fingerprint

    source, target = str(tmp_path / "source"), tmp_path / "target"
    spark.range(5).write.parquet(source)
    before = input_fingerprint(spark, source)
    (target / "run-0" / "_temporary").mkdir(parents=True)
    assert finished_run(spark, str(target)) is None
    spark.range(3).write.parquet(str(target / "run-1"))
    assert finished_run(spark, str(target)).endswith("run-1")
    spark.range(5).write.mode("append").parquet(source)
    assert input_fingerprint(spark, source) != before


def test_large_tables_get_more_shuffle_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "SHUFFLED_ROWS", 100)
    name, rows = "spark.sql.shuffle.partitions", spark.range(5000)
    before = spark.conf.get(name)
    with session.parts_for(rows):
        assert spark.conf.get(name) == "50"
    with session.parts_for(rows.limit(10)):
        assert spark.conf.get(name) == before
    assert spark.conf.get(name) == before


def test_current_row_moves_each_value_once(spark):
    """Made-up versions of two listings."""
    day, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2, 3, 4, 5, 678901)
    rows = [(1, day, 9, "a", 0.5), (1, later, 5, None, 1.5), (1, later, 5, "b", 2.5), (1, later, 4, "a", 3.5), (2, None, None, None, None)]
    made = spark.createDataFrame(rows, "id long, at timestamp, price long, note string, area double")
    found = cleaning.current_rows(made, "id", "at", "price", "note")
    assert found.dtypes == made.dtypes
    assert sorted(map(tuple, found.collect())) == [(1, later, 5, "b", 2.5), rows[4]]
    assert "min_by" not in found._jdf.queryExecution().toString()
