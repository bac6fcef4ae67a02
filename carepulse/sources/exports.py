"""CSV exports of small reports for download."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carepulse.sources.store import check_owned

# Timestamps keep their microseconds in exported text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Text no exported field holds; lets the reader tell an empty field (null)
# from a quoted empty string.
NULL_MARK = "\u0000"


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
    }


def export_csv(df: DataFrame, path: str, typed: bool = False) -> DataFrame:
    """Write ``df`` as one CSV file with a header line; return the file read back.

    Fields holding the delimiter, a quote or a line break are quoted and their
    quotes doubled; nulls are empty fields. Exports are bounded reports (at
    most a few hundred rows), so a single task writes the single file. The
    file is read back as text, or with ``df``'s types when ``typed``.
    """
    check_owned(df.sparkSession, path)
    df.coalesce(1).write.mode("overwrite").options(**_csv_options()).csv(path)
    schema = df.schema if typed else ", ".join(f"`{c}` string" for c in df.columns)
    # Reading back: an unquoted empty field is null, a quoted "" is empty text.
    return (
        df.sparkSession.read.schema(schema).options(**_csv_options())
        .option("multiLine", "true").option("nullValue", NULL_MARK).csv(path)
    )


# Columns of an upload file, in the order a blank template offers them.
UPLOAD_TEMPLATE_COLUMNS = [
    "national_id", "first_name", "last_name", "date_of_birth", "gender", "blood_type",
    "contact_email",
]


def export_upload_template(spark, path: str, columns: list[str] = UPLOAD_TEMPLATE_COLUMNS) -> DataFrame:
    """Write a header-only CSV file that uploaders fill in; return it read back."""
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return export_csv(empty, path)
