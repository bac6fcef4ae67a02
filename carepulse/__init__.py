"""carepulse: a Spark-native patient-data platform.

Raw registrations, vitals readings and prescriptions are refined through
bronze, silver and gold layers with DataFrame transformations; around the
layers sit declarative data checks, quality gates, CSV intake with
metadata-driven screening, insert-only merges, incremental upserts,
streaming intakes and dashboard / insight reports.

Package map:

* ``sources``    declared schemas, raw-table readers, versioned table store,
                 intake metadata and CSV line parsing
* ``functions``  column helpers (plain functions returning ``Column``)
* ``operators``  reusable DataFrame operators: latest row per key,
                 distributed sequencing, data checks, merges, size-checked
                 broadcast
* ``plans``      the bronze / silver / gold models and the reports built on them
* ``streaming``  Structured Streaming intakes
* ``jobs``       one function per named query, ``(spark, tables_dir) -> DataFrame``
"""

AS_OF_DATE = "2024-02-01"
"""Fixed clock used for ages and for every load or run time stamped by a job."""

RUN_TIME = "2024-02-01 00:00:00"
