"""Tables built from one another, each tested before another uses it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import quality as q
from farebox.operators.sinks import write_parquet

REPORT_SCHEMA = "model string, row_count bigint, tests int, failed_tests int, status string"
TESTS_SCHEMA = f"model string, {q.REPORT_SCHEMA}"


@dataclass
class Model:
    """A table, the function that computes it from the tables it needs, and its tests."""

    name: str
    build: Callable[..., DataFrame]
    needs: list[str] = field(default_factory=list)
    tests: list[q.Check] = field(default_factory=list)


def build_models(spark: SparkSession, models: list[Model], target: str, use_failed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write each model to ``<target>/<name>`` in the given order and test it.

    A model is skipped if one that it needs failed or was skipped; with
    ``use_failed`` all are built. The rows that fail a test are kept under
    ``<target>/failures/<model>``. A relationship test names its parent model.
    Returns a row for each model, and one for each test that was run.
    """
    built: dict[str, DataFrame] = {}
    report, results = [], []
    for model in models:
        if not all(name in built for name in model.needs):
            report.append((model.name, None, len(model.tests), None, "skipped"))
            continue
        tests = [replace(t, parent=built[t.parent]) if isinstance(t.parent, str) else t for t in model.tests]
        path = f"{target}/{model.name}"
        computed = model.build(*[built[name] for name in model.needs])
        rows, failures = q.write_checked(computed, tests, path)
        table = spark.read.schema(computed.schema).parquet(path)
        failed = [test for test, count in zip(tests, failures) if count]
        for test in failed:
            write_parquet(q.failing_rows(table, test), f"{target}/failures/{model.name}/{test.kind}-{test.column}", mode="overwrite")
        if use_failed or not failed:
            built[model.name] = table
        results += [(model.name, t.kind, t.column, n, "fail" if n else "pass") for t, n in zip(tests, failures)]
        report.append((model.name, rows, len(tests), len(failed), "fail" if failed else "pass"))
    return spark.createDataFrame(report, REPORT_SCHEMA), spark.createDataFrame(results, TESTS_SCHEMA)
