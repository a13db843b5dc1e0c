"""Data-quality checks that report ``(check_name, column_name, failures, status)``.

Row-level checks over one table (not null, accepted values, sign) are fused
into a single aggregate, so the table is scanned once for all of them. Key
checks (unique, relationships) aggregate or anti-join with partial aggregation
and a broadcast parent. Each check can also return its failing rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import epoch_micros
from farebox.operators.sinks import write_parquet

REPORT_SCHEMA = "check_name string, column_name string, failures bigint, status string"


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


@dataclass(eq=False)
class Check:
    """One declared test of a table."""

    kind: str
    column: str
    values: list = field(default_factory=list)
    parent: DataFrame | str | None = None
    parent_key: str | None = None


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(*columns: str) -> Check:
    """No two rows share a value of the column, or of all the columns together; NULLs don't count."""
    return Check("unique", ",".join(columns))


def accepted_values(column: str, values: list) -> Check:
    return Check("accepted_values", column, values=list(values))


def relationships(column: str, parent: DataFrame | str, parent_key: str) -> Check:
    return Check("relationships", column, parent=parent, parent_key=parent_key)


def non_negative(column: str) -> Check:
    return Check("non_negative", column)


def positive(column: str) -> Check:
    return Check("positive", column)


def _row_failure(check: Check) -> Column | None:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "positive":
        return c <= 0
    return None


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """The rows (or values, for key checks) that make ``check`` fail."""
    cond = _row_failure(check)
    if cond is not None:
        return df.where(cond)
    if check.kind == "unique":
        columns = check.column.split(",")
        return df.dropna(subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    c = F.col(check.column)
    if check.kind == "accepted_values":
        return df.where(c.isNotNull() & ~c.isin(check.values)).select(check.column).distinct()
    if check.kind == "relationships":
        parent = check.parent.select(F.col(check.parent_key).alias("__parent_key"))
        return df.where(c.isNotNull()).join(parent, c == F.col("__parent_key"), "left_anti")
    raise ValueError(check.kind)


def check_table(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Run a table's checks as one report DataFrame.

    Row checks share one aggregate; each key check is one aggregate or
    anti-join. The parts are unioned, so Spark can reuse a shared exchange of
    the input between them.
    """
    spark = df.sparkSession
    parts = []
    row_checks = [c for c in checks if _row_failure(c) is not None]
    if row_checks:
        agg = df.agg(*[F.count_if(_row_failure(c)).alias(f"__f{i}") for i, c in enumerate(row_checks)])
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c.kind).alias("check_name"), F.lit(c.column).alias("column_name"), F.col(f"__f{i}").alias("failures"))
                    for i, c in enumerate(row_checks)
                ]
            )
        )
        parts.append(agg.select(stacked.alias("r")).select("r.*"))
    for c in checks:
        if _row_failure(c) is not None:
            continue
        bad = failing_rows(df, c)
        parts.append(
            bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(c.kind).alias("check_name"), F.lit(c.column).alias("column_name"), "failures"
            )
        )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name", "column_name", F.col("failures").cast("bigint").alias("failures"), status_of(F.col("failures")).alias("status")
    )


def _without_parent(table: DataFrame, checks: list[Check]) -> list[int]:
    """For each relationship check, the number of rows whose value has no parent; one scan counts them all."""
    if not checks:
        return []
    rows = table.select(*dict.fromkeys(c.column for c in checks))
    for i, check in enumerate(checks):
        keys = check.parent.select(F.col(check.parent_key).alias(f"__parent{i}")).distinct()
        rows = rows.join(keys, F.col(check.column) == F.col(f"__parent{i}"), "left")
    missing = [F.col(c.column).isNotNull() & F.col(f"__parent{i}").isNull() for i, c in enumerate(checks)]
    return list(rows.agg(*[F.count_if(m).alias(f"__missing{i}") for i, m in enumerate(missing)]).first())


def write_checked(df: DataFrame, checks: list[Check], path: str) -> tuple[int, list[int]]:
    """Write ``df`` to ``path`` and test it: the number of rows, and of failures for each check.

    Tests of single rows are counted while the rows are written; only key tests
    read the table again, all relationships together. Values outside an accepted
    list count once a row.
    """

    def failing(check: Check) -> Column | None:
        if check.kind == "accepted_values":
            return ~F.col(check.column).isin(check.values)
        return _row_failure(check)

    counted = [i for i, c in enumerate(checks) if failing(c) is not None]
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(failing(checks[i])).alias(str(i)) for i in counted])
    write_parquet(observed, path, mode="overwrite")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    linked = [i for i, c in enumerate(checks) if c.kind == "relationships"]
    failures = {i: seen.get[str(i)] for i in counted} | dict(zip(linked, _without_parent(table, [checks[i] for i in linked])))
    return seen.get["rows"], [failures[i] if i in failures else failing_rows(table, c).count() for i, c in enumerate(checks)]


def keep_failing_rows(df: DataFrame, checks: list[Check], report: DataFrame, path: str) -> DataFrame:
    """Write the failing rows of each failed check to ``<path>/<check>-<column>``; return the report, computed once."""
    results = report.collect()
    failed = {(r["check_name"], r["column_name"]) for r in results if r["status"] != "pass"}
    for check in checks:
        if (check.kind, check.column) in failed:
            failing_rows(df, check).write.parquet(f"{path}/{check.kind}-{check.column}")
    return df.sparkSession.createDataFrame(results, report.schema)


class ChecksFailed(RuntimeError):
    """Raised when a check suite reports a failure."""


def enforce(report: DataFrame) -> DataFrame:
    """Fail the run if any check failed; return the (collected-once) report otherwise.

    The report is a handful of rows, so it is brought to the driver.
    """
    rows = report.collect()
    failed = [r for r in rows if r["status"] != "pass"]
    if failed:
        raise ChecksFailed("failed checks: " + ", ".join(f"{r['check_name']}({r['column_name']})={r['failures']}" for r in failed))
    return report.sparkSession.createDataFrame(rows, report.schema)


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once (NULL is a value)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_custom(spark: SparkSession, name: str, value: Column | DataFrame, expected: int) -> DataFrame:
    """A scalar query that must equal ``expected``."""
    frame = value if isinstance(value, DataFrame) else spark.range(1).select(value.alias("value"))
    v = F.col(frame.columns[0]).cast("bigint")
    return frame.select(
        F.lit(name).alias("check_name"),
        v.alias("value"),
        F.lit(expected).cast("bigint").alias("expected"),
        F.when(v.eqNullSafe(F.lit(expected)), F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def check_freshness(df: DataFrame, column: str, as_of: str, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age in hours of the newest ``column`` value against ``as_of``, graded pass/warn/error."""
    latest = df.agg(F.max(column).alias("latest"))
    age = (epoch_micros(F.lit(as_of).cast("timestamp_ntz")) - epoch_micros("latest")).cast("double") / F.lit(3.6e9)
    graded = latest.select("latest", age.alias("age_hours"))
    return graded.withColumn(
        "status",
        F.when(F.col("age_hours") > error_hours, "error").when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"),
    )


def check_contract(df: DataFrame, contract: list[tuple[str, str]]) -> DataFrame:
    """Compare a frame's columns with declared (name, type) pairs; names ignore case.

    Works on the schema only, so no rows are read.
    """
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}
    declared = {name.lower() for name, _ in contract}
    rows = []
    for name, dtype in contract:
        got = actual.get(name.lower())
        got_type = got[1] if got else None
        rows.append((name, dtype, got_type, "pass" if got_type == dtype else "fail"))
    for key, (name, dtype) in actual.items():
        if key not in declared:
            rows.append((name, None, dtype, "fail"))
    return df.sparkSession.createDataFrame(rows, "column_name string, declared_type string, actual_type string, status string")
