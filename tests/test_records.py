"""Records of uploads whose quoted fields span lines, against Python's csv module."""

import csv
import io
import json
import os
import random

import duckdb
from pyspark.sql import functions as F

from carepulse.jobs.intake import upload_files_ingest
from carepulse.plans.intake import PATIENT_COLUMNS
from carepulse.plans.intake_run import intake_paths
from carepulse.session import workspace
from carepulse.sources.intake import split_fields
from carepulse.sources.records import file_lines, join_records
from carepulse.sources.uploads import read_upload_lines


def plain_records(text, delimiter):
    rows = csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""), delimiter=delimiter)
    return [[v or None for v in row] for row in rows if row]


def spark_records(lines, delimiters, **options):
    records = join_records(lines, delimiters, **options).join(delimiters, "source_name")
    fields = split_fields(F.col("line"), F.col("csv_delimiter")).alias("fields")
    out = {}
    for r in records.select("file_name", "line_no", fields).orderBy("line_no").collect():
        out.setdefault(r.file_name, []).append(r.fields)
    return out


def test_random_files_agree_with_the_csv_module(spark):
    # Made-up files of quotes, delimiters and line ends in any order, closed or not.
    draw, files = random.Random(4), []
    for k in range(400):
        mark = draw.choice(",;|")
        pieces = draw.choices(['"', '""', mark, f'{mark}"', f'"{mark}', "\n", "\r\n", f'"\n"', "a", "é b", "\n\n"], k=draw.randrange(30))
        files.append((f"{mark}/{k}", mark, draw.choice(["", "﻿"]) + "".join(pieces) + "\n"))
    whole = spark.createDataFrame(files, "file_name string, source_name string, content string")
    delimiters = spark.createDataFrame([(m, m) for m in ",;|"], "source_name string, csv_delimiter string")
    got = spark_records(file_lines(whole), delimiters, lines_per_slice=2)
    for name, mark, text in files:
        assert got.get(name, []) == plain_records(text, mark), repr(text)


def test_files_on_disk_give_the_same_records(spark, odd_dir, scratch_dir):
    files = duckdb.sql(f"select file_name, source_name, content from '{odd_dir}/upload_files.parquet'").fetchall()
    for name, source, content in files:
        os.makedirs(f"{scratch_dir}/{source}", exist_ok=True)
        with open(f"{scratch_dir}/{source}/{os.path.basename(name)}", "w", encoding="utf-8", newline="") as file:
            file.write(content)
    delimiters = spark.createDataFrame([(s, ",") for s in {s for _, s, _ in files}], "source_name string, csv_delimiter string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # several tasks read each file
    try:
        got = spark_records(read_upload_lines(spark, scratch_dir), delimiters, lines_per_slice=7)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"{source}/{os.path.basename(name)}": plain_records(content, ",") for name, source, content in files}


def expected_rows(tables):
    """Every data record of the files that are not refused, by the rules of the intake."""
    config = {}
    for row in duckdb.sql(f"from '{tables}/source_config.parquet' where is_active order by last_updated").df().to_dict("records"):
        config[row["source_name"]] = row

    def parsed(text, kind):
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            return kind()
        return value if isinstance(value, kind) else kind()

    out = []
    for name, source, content in duckdb.sql(f"select file_name, source_name, content from '{tables}/upload_files.parquet'").fetchall():
        if source not in config:
            continue
        own = config[source]
        expected, optional = (parsed(own[c], list) for c in ("expected_columns", "optional_columns"))
        mapping = parsed(own["column_mapping"], dict)
        header, *records = plain_records(content, own["csv_delimiter"])
        header = [(h or "").strip(" ") for h in header]
        header = [mapping.get(h, h) for h in header]
        if any(c not in header for c in expected if c not in optional):
            continue
        for number, record in enumerate(records):
            values = dict(zip(reversed(header), reversed(record + [None] * (len(header) - len(record))), strict=False))
            shaped = [values.get(c) if c in expected + optional else None for c in PATIENT_COLUMNS]
            person = shaped[0]
            if own["national_id_filter"]:
                person = (person or "").strip(" ")
                valid = len(person) == own["national_id_length"] and all(c.isdecimal() for c in person)
            else:
                valid = person is not None
            out.append((name, source, number, *shaped, valid))
    return out


def test_whole_files_are_staged_or_rejected(spark, odd_dir, sf_mid):
    for tables in (odd_dir, sf_mid):
        want = expected_rows(tables)
        for _ in range(2):  # a rerun replaces its own rows
            got = [tuple(r) for r in upload_files_ingest(spark, tables).collect()]
            assert sorted(got, key=repr) == sorted(want, key=repr)
            paths = intake_paths(f"{workspace(spark, tables)}/intake")
            names = [r[0] for r in want]
            staged = spark.read.parquet(paths["staging"]).where(F.col("_source_file").isin(names)).count()
            rejected = spark.read.parquet(paths["rejected"]).where(F.col("file_name").isin(names)).count()
            assert (staged, rejected) == (sum(r[-1] for r in want), sum(not r[-1] for r in want))
        refused = {r.file_name for r in spark.read.parquet(paths["refused"]).collect()}
        assert refused and not refused & set(names)
        assert any("\n" in (v or "") for r in want for v in r[3:10])
