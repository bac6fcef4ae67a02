"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None):
    cols, expected = duckdb_rows(tables_dir, sql)
    if columns is None:
        columns = cols
    got = [tuple(r) for r in spark_df.select(*columns).collect()]
    exp_idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in exp_idx) for r in expected]
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(
            f"rows differ: spark={len(g)} duckdb={len(e)}\n"
            f"only in duckdb: {missing}\nonly in spark: {extra}"
        )


def shuffled_rows(df) -> int:
    """Rows that the query of ``df`` sends from task to task when it runs."""
    df.collect()
    plans, rows = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        else:
            if name == "Exchange":
                rows += plan.metrics().apply("shuffleRecordsWritten").value()
            plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return rows
