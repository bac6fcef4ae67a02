"""The index of persons against a plain walk over all records."""

import datetime as dt
import unicodedata

import duckdb
import pytest

from carepulse.jobs.history import master_patient_index
from carepulse.jobs.intake import staging_rows
from carepulse.plans.master_index import master_index, person_key
from carepulse.sources.tables import PATIENTS, REGISTRATIONS

UPLOADED = dt.datetime(2024, 2, 1)


def good(value):
    value = (value or "").strip(" ")
    if len(value) == 14 and all(c.isdecimal() for c in value):
        return "".join(str(unicodedata.decimal(c)) for c in value)
    return None


def expected(patients, registrations, staged):
    people = {}
    records = [(0, r, good(r["national_id"]) or good(r["patient_id"]), r["loaded_at"]) for r in patients]
    records += [(1, r, good(r["national_id"]), r["submitted_at"]) for r in registrations]
    records += [(2, r, good(r["national_id"]), UPLOADED) for r in staged]
    for table, row, person, time in records:
        if person is None:
            continue
        counts, newest = people.setdefault(person, ([0, 0, 0], {}))
        counts[table] += 1
        for field in ("first_name", "last_name", "date_of_birth", "contact_email"):
            value = row[field]
            if isinstance(value, str):
                value = value.strip(" ") or None
                if field == "date_of_birth" and value is not None:
                    try:
                        value = dt.datetime.strptime(row[field], "%Y-%m-%d").date() if len(row[field]) == 10 else None
                    except ValueError:
                        value = None
            if value is not None:
                newest[field] = max(newest.get(field, (dt.datetime.min, value)), (time, value))
    return sorted(
        ((person, *counts, *[newest.get(f, (None, None))[1] for f in ("first_name", "last_name", "date_of_birth", "contact_email")])
         for person, (counts, newest) in people.items()), key=repr)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_equals_a_plain_walk(spark, odd_dir, sf_mid, which):
    tables = odd_dir if which == "odd" else sf_mid
    read = lambda name: duckdb.sql(f"from '{tables}/{name}.parquet'").fetchall()
    named = lambda schema, name: [dict(zip(schema.fieldNames(), r, strict=True)) for r in read(name)]
    want = expected(
        named(PATIENTS, "patients"), named(REGISTRATIONS, "registrations"),
        [r.asDict() for r in staging_rows(spark, tables).collect()],
    )
    assert sorted(map(tuple, master_patient_index(spark, tables).collect()), key=repr) == want


def test_padding_and_scripts_make_no_new_person(spark):
    ids = ["12345678901234", " 12345678901234  ", "١٢٣٤٥٦٧٨٩٠١٢٣٤", "𝟏𝟐𝟑𝟒𝟓𝟔𝟕𝟖𝟗𝟎𝟏𝟐𝟑𝟒", "1234567890123", "1234567890123x", "12345678901234\n", "", None]
    frame = spark.createDataFrame([(k, i) for k, i in enumerate(ids)], "k int, id string")
    got = [r.p for r in frame.select("k", person_key(frame["id"]).alias("p")).orderBy("k").collect()]
    assert got == ["12345678901234"] * 4 + [None] * 5


def test_no_records(spark):
    empty = [spark.createDataFrame([], s) for s in (PATIENTS, REGISTRATIONS)]
    staged = spark.createDataFrame([], "national_id string, first_name string, last_name string, date_of_birth string, contact_email string")
    assert master_index(*empty, staged).count() == 0
