"""One entry for each real person, across all tables that register people.

Uploads give a returning patient a new patient_id, so only the national ID says
who somebody is. Each field is taken from the newest record that has it: one
aggregate over all records, reduced on the map side, whatever a person's number
of records.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import RUN_TIME
from carepulse.functions.columns import national_id_valid
from carepulse.plans.intake import real_date

ID_LENGTH = 14
TEXT_FIELDS = ["first_name", "last_name", "contact_email"]
INDEX_COLUMNS = [
    "person_id", "patients_rows", "form_rows", "upload_rows", "first_name", "last_name", "date_of_birth",
    "contact_email",
]


@cache
def _decimal_digits() -> tuple[str, str]:
    """The decimal digits of all scripts, and the digit 0-9 for each."""
    digits = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


def person_key(value: Column) -> Column:
    """A national ID in the digits 0-9 and without padding; null if it isn't a good one."""
    trimmed = F.trim(value)
    return F.when(national_id_valid(trimmed, ID_LENGTH), F.translate(trimmed, *_decimal_digits()))


def _records(table: DataFrame, counted: str, key: Column, time: Column, born: Column) -> DataFrame:
    text = [F.when(F.trim(c) != "", F.trim(c)).alias(c) for c in TEXT_FIELDS]
    return table.select(
        key.alias("person_id"), F.lit(counted).alias("table"), time.alias("time"), born.alias("date_of_birth"), *text
    ).where(F.col("person_id").isNotNull())


def master_index(patients: DataFrame, registrations: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per person: their records in each table, and the newest value of every field.

    A record's person is its national ID; a loaded patient without a good one is
    known by a good patient_id. Records with neither are left out.
    """
    own = person_key(F.col("national_id"))
    born = F.col("date_of_birth")
    records = (
        _records(patients, "patients_rows", F.coalesce(own, person_key(F.col("patient_id"))), F.col("loaded_at"), born)
        .unionByName(_records(registrations, "form_rows", own, F.col("submitted_at"), born))
        .unionByName(_records(staged, "upload_rows", own, F.lit(RUN_TIME).cast("timestamp_ntz"), real_date("date_of_birth")))
    )

    def newest(field: str) -> Column:
        return F.max(F.when(F.col(field).isNotNull(), F.struct("time", field)))[field].alias(field)

    return records.groupBy("person_id").agg(
        *[F.count_if(F.col("table") == t).alias(t) for t in ("patients_rows", "form_rows", "upload_rows")],
        *[newest(c) for c in [*TEXT_FIELDS, "date_of_birth"]],
    ).select(*INDEX_COLUMNS)
