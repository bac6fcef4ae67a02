"""Positions, fields and ids of uploads, at sizes and in spellings that small samples don't hold."""

import csv
import io

from pyspark.sql import functions as F

from carepulse.functions.columns import national_id_reason, national_id_valid
from carepulse.operators.sequence import sequence_within
from carepulse.plans.dashboard import FLAGS, dashboard_flags
from carepulse.plans.monitoring import approx_distinct_patients_by_source
from carepulse.sources.exports import export_csv
from carepulse.sources.intake import parse_intake_lines, split_fields
from carepulse.session import workspace


def test_positions_of_two_million_rows_with_a_payload(spark):
    rows = spark.range(2_000_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("g"), "id",
        F.sha1(F.col("id").cast("string")).alias("payload"),
    )
    out = sequence_within(rows, ["g"], [F.col("id").asc()], F.floor(F.col("id") / 50_000), "seq")
    total = out.groupBy("g").agg(
        F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"),
        F.count_distinct("seq").alias("different"), F.corr("seq", "id").alias("rising"),
    ).collect()
    assert sum(r.n for r in total) == 2_000_000
    assert all(r.low == 1 and r.high == r.n == r.different and r.rising > 0.99 for r in total)


def test_row_numbers_of_a_large_upload(spark):
    n = 1_500_000
    lines = spark.range(n + 1).select(
        F.lit("big.csv").alias("file_name"), F.lit("s").alias("source_name"), F.col("id").alias("line_no"),
        F.concat(F.lit("a"), F.col("id"), F.lit(",b")).alias("line"),
    )
    files = spark.createDataFrame([("big.csv", ",", ["x", "y"])], "file_name string, csv_delimiter string, headers array<string>")
    parsed = parse_intake_lines(lines, files)
    wrong = parsed.where(F.col("values")[0] != F.concat(F.lit("a"), F.col("row_number") + 1)).count()
    assert (parsed.count(), wrong) == (n, 0)


def test_fields_agree_with_the_csv_module(spark):
    # Made-up lines: stray quotes, quoted delimiters, doubled and unclosed quotes, text after a quote.
    texts = ['1,5" pipe,x', '"a,b",c', '"say ""hi""",2', ',,', ' , ', '"ab"c,d', '"open,1', 'a,"",b', '""""', 'x']
    for mark in (",", ";", "|", "\t"):
        lines = [t.replace(",", mark) for t in texts]
        df = spark.createDataFrame([(k, t, mark) for k, t in enumerate(lines)], "k int, line string, d string")
        got = {r.k: r.f for r in df.select("k", split_fields(F.col("line"), F.col("d")).alias("f")).collect()}
        for k, line in enumerate(lines):
            assert got[k] == [v or None for v in next(csv.reader(io.StringIO(line), delimiter=mark))], line


def test_only_empty_lines_are_skipped(spark):
    rows = [("f", "s", k, t) for k, t in enumerate(["x\ty", "\t", "", "   ", "1\t2"])]
    lines = spark.createDataFrame(rows, "file_name string, source_name string, line_no long, line string")
    files = spark.createDataFrame([("f", "\t", ["x", "y"])], "file_name string, csv_delimiter string, headers array<string>")
    got = {r.row_number: list(r["values"]) for r in parse_intake_lines(lines, files).collect()}
    assert got == {0: [None, None], 1: ["   ", None], 2: ["1", "2"]}


def test_ids_with_a_final_line_break_are_refused(spark):
    ids = ["12345678901234", "1234567890123\n", "1234567890123\r", "1234567890123 ", "12345678901234\n"]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    got = df.select(national_id_valid("v", 14).alias("ok"), national_id_reason("v").alias("why")).collect()
    assert [r.ok for r in got] == [True] + [False] * 4
    assert [r.why is None for r in got] == [True] + [False] * 4


def test_small_distinct_counts_are_exact(spark):
    df = spark.range(200 * 99).select(
        (F.col("id") % 200).cast("string").alias("source_system"), F.sha1(F.col("id").cast("string")).alias("patient_id")
    )
    assert {r.patients_approx for r in approx_distinct_patients_by_source(df).collect()} == {99}


def test_flags_of_an_empty_dashboard(spark):
    empty = spark.createDataFrame([], ", ".join(f"{flag} boolean" for flag in FLAGS))
    assert {(r.patients, r.share_pct) for r in dashboard_flags(empty).collect()} == {(0, 0.0)}


def test_exports_keep_padding(spark, odd_dir):
    df = spark.createDataFrame([("a ", " b")], "x string, y string")
    assert [tuple(r) for r in export_csv(df, f"{workspace(spark, odd_dir)}/padded").collect()] == [("a ", " b")]
