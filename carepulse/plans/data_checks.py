"""The declared data checks applied to the platform's tables, with SQL statements.

Models available to the checks: the raw ``patients``, ``vitals`` and
``medications`` tables and every bronze, silver and gold model built from
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators import checks as C
from carepulse.plans import bronze, gold, silver
from carepulse.plans.bronze import BRONZE_MEDICATIONS_SQL, BRONZE_PATIENTS_SQL, BRONZE_VITALS_SQL
from carepulse.plans.gold import DOCTOR_DASHBOARD_SQL, PATIENT_SUMMARY_SQL, RISK_SCORES_SQL
from carepulse.plans.silver import (
    SILVER_MEDICATIONS_SQL,
    SILVER_PATIENTS_SQL,
    SILVER_VITALS_SQL,
)

def _model_checks(layer: str, model: str, *specs) -> list[C.Check]:
    out = []
    for check_type, column, *extra in specs:
        kw = extra[0] if extra else {}
        out.append(C.Check(check_type, model, column, layer=layer, **kw))
    return out


def _rel(parent: str) -> dict:
    return {"parent": parent, "parent_column": "patient_id"}


def _range(lo=None, hi=None) -> dict:
    return {"min_value": lo, "max_value": hi}


GOLD_RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")


def _lineage(name: str) -> dict:
    return {"reported_column": name}


# Every check the three layers declare on their models. The lineage columns of
# the declarations are this build's load time (``loaded_at``) and source tag
# (``source_table``).
DECLARED_CHECKS: list[C.Check] = [
    *_model_checks(
        "bronze", "bronze_patients",
        ("not_null", "patient_id"), ("unique", "patient_id"), ("not_null", "national_id"),
        ("not_null", "first_name"), ("not_null", "last_name"),
        ("accepted_values", "gender", {"values": C.BRONZE_GENDERS}),
        ("not_null", "loaded_at", _lineage("_bronze_loaded_at")), ("not_null", "source_table", _lineage("_dbt_run_id")),
    ),
    *_model_checks(
        "bronze", "bronze_vitals",
        ("not_null", "vital_id"), ("unique", "vital_id"), ("not_null", "patient_id"),
        ("relationships", "patient_id", _rel("bronze_patients")), ("not_null", "recorded_at"),
        ("not_null", "source_system"),
    ),
    *_model_checks(
        "bronze", "bronze_medications",
        ("not_null", "med_id"), ("unique", "med_id"), ("not_null", "patient_id"),
        ("relationships", "patient_id", _rel("bronze_patients")), ("not_null", "drug_name"),
        ("not_null", "loaded_at", _lineage("_bronze_loaded_at")),
    ),
    *_model_checks(
        "silver", "silver_patients",
        ("not_null", "patient_id"), ("unique", "patient_id"), ("not_null", "full_name"),
        ("not_null", "age_years"), ("accepted_range", "age_years", _range(0, 130)),
        ("accepted_values", "gender", {"values": C.SILVER_GENDERS}),
        ("not_null", "loaded_at", _lineage("_silver_loaded_at")),
    ),
    *_model_checks(
        "silver", "silver_vitals",
        ("not_null", "vital_id"), ("unique", "vital_id"), ("not_null", "patient_id"),
        ("relationships", "patient_id", _rel("silver_patients")), ("not_null", "recorded_at"),
        ("accepted_range", "systolic_bp", _range(60, 250)),
        ("accepted_range", "diastolic_bp", _range(40, 150)),
        ("accepted_range", "heart_rate", _range(30, 220)),
        ("accepted_range", "spo2_pct", _range(70, 100)), ("bp_bounds", "systolic_bp"),
    ),
    *_model_checks(
        "silver", "silver_medications",
        ("not_null", "med_id"), ("unique", "med_id"), ("not_null", "patient_id"),
        ("relationships", "patient_id", _rel("silver_patients")), ("not_null", "drug_name"),
        ("accepted_values", "frequency", {"values": C.FREQUENCY_VOCABULARY}),
        ("accepted_range", "dosage_mg", _range(0, None)), ("not_null", "loaded_at", _lineage("_silver_loaded_at")),
    ),
    *_model_checks(
        "gold", "patient_summary",
        ("not_null", "patient_id"), ("unique", "patient_id"), ("not_null", "full_name"),
        ("accepted_range", "avg_systolic_bp", _range(60, 250)),
    ),
    *_model_checks(
        "gold", "risk_scores",
        ("not_null", "patient_id"), ("unique", "patient_id"),
        ("accepted_values", "risk_level", {"values": GOLD_RISK_LEVELS}),
        ("not_null", "composite_risk_score"),
        ("accepted_range", "composite_risk_score", _range(0, 200)),
    ),
    *_model_checks(
        "gold", "doctor_dashboard",
        ("not_null", "patient_id"), ("unique", "patient_id"),
        ("accepted_values", "risk_level", {"values": GOLD_RISK_LEVELS}),
        ("not_null", "flag_high_risk"), ("not_null", "flag_low_spo2"), ("not_null", "flag_high_bp"),
    ),
]


def models_from_raw(patients: DataFrame, vitals: DataFrame, medications: DataFrame) -> dict:
    """Lazy plans of every model, keyed by model name."""
    bp = bronze.bronze_patients(patients)
    bv = bronze.bronze_vitals(vitals)
    bm = bronze.bronze_medications(medications)
    sp, sv, sm = silver.silver_patients(bp), silver.silver_vitals(bv), silver.silver_medications(bm)
    wide = gold.patient_wide(sp, sv, sm)
    return {
        "patients": patients, "vitals": vitals, "medications": medications,
        "bronze_patients": bp, "bronze_vitals": bv, "bronze_medications": bm,
        "silver_patients": sp, "silver_vitals": sv, "silver_medications": sm,
        "patient_summary": gold.patient_summary(wide), "risk_scores": gold.risk_scores(wide),
    }


def suite_report(results: DataFrame) -> DataFrame:
    """Check-suite rows: PASS when nothing failed, else FAIL."""
    return results.select(
        "check_name", "check_type", "model", "records_checked", "records_failed",
        F.when(F.col("records_failed") == 0, "PASS").otherwise("FAIL").alias("status"),
    )


# ------------------------------------------------------------ SQL statements

def _not_null_sql(c: C.Check) -> str:
    return (
        f"SELECT '{c.model}' AS table_name, '{c.column}' AS column_name, "
        f"CAST(COUNT(*) AS BIGINT) AS records_checked, "
        f"CAST(COUNT(*) FILTER (WHERE {c.column} IS NULL) AS BIGINT) AS records_failed "
        f"FROM {c.model}"
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_not_null_sql(c) for c in C.NOT_NULL_CHECKS)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS table_name, '{c.column}' AS column_name, "
    f"CAST({c.column} AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS occurrences "
    f"FROM {c.model} WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING COUNT(*) > 1"
    for c in C.UNIQUE_CHECKS
)

_MODEL_CTES = f"""
bronze_patients AS ({BRONZE_PATIENTS_SQL}),
silver_patients AS ({SILVER_PATIENTS_SQL}),
silver_vitals AS ({SILVER_VITALS_SQL}),
silver_medications AS ({SILVER_MEDICATIONS_SQL}),
patient_summary AS ({PATIENT_SUMMARY_SQL}),
risk_scores AS ({RISK_SCORES_SQL}),
bronze_vitals AS ({BRONZE_VITALS_SQL}),
bronze_medications AS ({BRONZE_MEDICATIONS_SQL}),
doctor_dashboard AS ({DOCTOR_DASHBOARD_SQL})
"""


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_ACCEPTED_VALUES_SQL = f"WITH {_MODEL_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, {c.column} AS value, "
    f"CAST(COUNT(*) AS BIGINT) AS rows FROM {c.model} "
    f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({_in_list(c.values)}) GROUP BY {c.column}"
    for c in C.ACCEPTED_VALUES_CHECKS
)

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS child_table, {c.column} AS patient_id, CAST(COUNT(*) AS BIGINT) AS rows "
    f"FROM {c.model} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
    f"(SELECT {c.parent_column} FROM {c.parent} WHERE {c.parent_column} IS NOT NULL) "
    f"GROUP BY {c.column}"
    for c in C.RELATIONSHIP_CHECKS
)


def _range_cond(c: C.Check) -> str:
    parts = []
    if c.min_value is not None:
        parts.append(f"{c.column} < {c.min_value}")
    if c.max_value is not None:
        parts.append(f"{c.column} > {c.max_value}")
    return f"{c.column} IS NOT NULL AND ({' OR '.join(parts)})"


CHECK_ACCEPTED_RANGE_SQL = f"WITH {_MODEL_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, "
    f"CAST(COUNT({c.column}) AS BIGINT) AS records_checked, "
    f"CAST(COUNT(*) FILTER (WHERE {_range_cond(c)}) AS BIGINT) AS records_failed FROM {c.model}"
    for c in C.RANGE_CHECKS
)

_BP_OUT = (
    "((systolic_bp IS NOT NULL AND (systolic_bp < 60 OR systolic_bp > 250)) OR "
    "(diastolic_bp IS NOT NULL AND (diastolic_bp < 40 OR diastolic_bp > 150)))"
)
_BP_FAIL = (
    f"({_BP_OUT} OR (systolic_bp IS NOT NULL AND diastolic_bp IS NOT NULL "
    "AND systolic_bp <= diastolic_bp))"
)

CHECK_BP_BOUNDS_SQL = f"""
WITH sv AS ({SILVER_VITALS_SQL})
SELECT vital_id, patient_id, recorded_at, systolic_bp, diastolic_bp,
       CASE WHEN {_BP_OUT} THEN 'out_of_range' ELSE 'systolic_not_above_diastolic' END AS reason
FROM sv WHERE {_BP_FAIL}
"""


def _suite_part(c: C.Check) -> str:
    head = f"SELECT '{c.name}' AS check_name, '{c.check_type}' AS check_type, '{c.model}' AS model, "
    if c.check_type == "unique":
        return (
            head + "CAST(SUM(k) AS BIGINT) AS records_checked, "
            f"CAST(COALESCE(SUM(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS records_failed "
            f"FROM (SELECT {c.column} AS v, COUNT(*) AS k FROM {c.model} GROUP BY {c.column})"
        )
    if c.check_type == "relationships":
        return (
            head + "CAST(COUNT(*) AS BIGINT) AS records_checked, "
            f"CAST(COUNT(*) FILTER (WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
            f"(SELECT {c.parent_column} FROM {c.parent} WHERE {c.parent_column} IS NOT NULL)) AS BIGINT) "
            f"AS records_failed FROM {c.model}"
        )
    if c.check_type == "not_null":
        cond = f"{c.column} IS NULL"
    elif c.check_type == "accepted_values":
        cond = f"{c.column} IS NOT NULL AND {c.column} NOT IN ({_in_list(c.values)})"
    elif c.check_type == "accepted_range":
        cond = _range_cond(c)
    else:
        cond = _BP_FAIL
    return (
        head + "CAST(COUNT(*) AS BIGINT) AS records_checked, "
        f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS records_failed FROM {c.model}"
    )


CHECK_SUITE_SQL = (
    f"WITH {_MODEL_CTES},\nr AS (\n"
    + "\nUNION ALL\n".join(_suite_part(c) for c in DECLARED_CHECKS)
    + ")\nSELECT check_name, check_type, model, records_checked, records_failed, "
    "CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r"
)


def _layer_sql() -> str:
    cases = " ".join(f"WHEN '{c.name}' THEN '{c.layer}'" for c in DECLARED_CHECKS)
    return f"CASE check_name {cases} END"


QUALITY_GATE_RUN_SQL = (
    f"WITH s AS ({CHECK_SUITE_SQL}),\n"
    "g AS (SELECT check_name, check_type, records_checked, records_failed, "
    f"{_layer_sql()} AS layer, "
    "CASE WHEN records_checked > 0 THEN CAST(ROUND(CAST(100.0 * records_failed / records_checked "
    "AS DECIMAL(38, 12)), 2) AS DOUBLE) ELSE 0.0 END AS failure_rate_pct FROM s),\n"
    "h AS (SELECT *, CASE WHEN records_failed = 0 THEN 'PASS' WHEN failure_rate_pct <= 1.0 THEN 'WARN' "
    "ELSE 'FAIL' END AS status FROM g)\n"
    "SELECT layer, check_name AS rule_name, check_type, records_checked, records_failed, "
    "failure_rate_pct, status, "
    "CASE WHEN bool_or(status = 'ERROR') OVER () THEN 'ERROR' "
    "WHEN bool_or(status = 'FAIL') OVER () THEN 'FAILED' "
    "WHEN bool_or(status = 'WARN') OVER () THEN 'WARNING' ELSE 'PASSED' END AS run_status FROM h"
)


DECLARED_CHECK_SUITE_SQL = (
    f"WITH {_MODEL_CTES},\nr AS (\n"
    + "\nUNION ALL\n".join(
        _suite_part(c).replace("SELECT ", f"SELECT '{c.layer}' AS layer, ", 1)
        for c in DECLARED_CHECKS
    )
    + ")\nSELECT layer, check_name, check_type, model, records_checked, records_failed, "
    "CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r"
)
