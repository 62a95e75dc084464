"""Declarative data-quality rules and warehouse checks, each evaluated in one pass.

A rule is a named boolean Column that is true when a row fails it. Every report here
turns a list of rules into a single aggregate over the table, so the table is scanned
once however many rules there are, and partial aggregation keeps the shuffle tiny.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """A quality rule: `fails` is true, never NULL, for a row that breaks it."""

    name: str
    flag: str
    fails: Column
    comment: str


def failed_count(fails: Column) -> Column:
    """Rows failing a rule; NULL over an empty table, so an empty input never reports PASS."""
    return F.sum(F.when(fails, 1).otherwise(0)).cast("long")


def quality_report(
    df: DataFrame,
    rules: Sequence[Rule],
    checked_at: dt.datetime,
    row_count_name: str = "dq_row_count",
    row_count_comment: str = "Rows loaded into staging",
) -> DataFrame:
    """One result row per check: first the row count (INFO), then one PASS/FAIL row per rule.

    All counts come from a single aggregate, then the one-row result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_checked")]
    aggs += [failed_count(r.fails).alias(f"_failed_{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    ts = F.lit(checked_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    rows = [
        F.struct(
            F.lit(1).cast("long").alias("check_id"),
            F.lit(row_count_name).alias("check_name"),
            F.lit("INFO").alias("check_status"),
            F.col("_checked").cast("long").alias("checked_rows"),
            F.lit(0).cast("long").alias("failed_rows"),
            ts.alias("check_datetime"),
            F.lit(row_count_comment).alias("comment"),
        )
    ]
    for i, r in enumerate(rules):
        failed = F.col(f"_failed_{i}")
        rows.append(
            F.struct(
                F.lit(i + 2).cast("long").alias("check_id"),
                F.lit(r.name).alias("check_name"),
                F.when(failed == 0, "PASS").otherwise("FAIL").alias("check_status"),
                F.col("_checked").cast("long").alias("checked_rows"),
                failed.alias("failed_rows"),
                ts.alias("check_datetime"),
                F.lit(r.comment).alias("comment"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def with_rule_flags(df: DataFrame, rules: Sequence[Rule], count_name: str | None = None) -> DataFrame:
    """Add one boolean column per rule and, optionally, how many rules the row fails."""
    out = df.select("*", *[r.fails.alias(r.flag) for r in rules])
    if count_name:
        total = sum((F.col(r.flag).cast("int") for r in rules), F.lit(0))
        out = out.withColumn(count_name, total.cast("int"))
    return out


def any_fails(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.fails
    return out


def failures_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    rules: Sequence[Rule],
    column_names: Sequence[str],
) -> DataFrame:
    """Per group: rows checked, rows failing each rule, rows failing none."""
    aggs = [F.count(F.lit(1)).alias("checked_rows")]
    aggs += [failed_count(r.fails).alias(n) for r, n in zip(rules, column_names)]
    aggs.append(failed_count(~any_fails(rules)).alias("valid_rows"))
    return df.groupBy(*keys).agg(*aggs)


@dataclass(frozen=True)
class KeySpec:
    """A table to check: its key and the columns that must not be NULL."""

    table_name: str
    df: DataFrame
    key: str
    required: Sequence[str]


def key_checks(spark: SparkSession, specs: Sequence[KeySpec]) -> DataFrame:
    """Duplicate keys and NULL counts per table, one (table, check, violations) row each.

    Per table this is one pass: rows are grouped by key with NULL counts summed per group,
    then the groups are summed; duplicate_key counts non-NULL key values held by several rows.
    """
    frames = []
    for spec in specs:
        nulls = [f"count_if(`{c}` IS NULL) AS _null_{i}" for i, c in enumerate(spec.required)]
        per_key = spec.df.groupBy(spec.key).agg(F.expr("count(1) AS _rows"), *map(F.expr, nulls))
        checks = [("duplicate_key", f"count_if(`{spec.key}` IS NOT NULL AND _rows > 1)")]
        checks += [(f"not_null:{c}", f"sum(_null_{i})") for i, c in enumerate(spec.required)]
        rows = ", ".join(f"struct('{name}' AS check_name, coalesce({count}, 0L) AS violations)" for name, count in checks)
        frames.append(
            per_key.agg(F.expr(f"array({rows}) AS checks")).selectExpr(f"'{spec.table_name}' AS table_name", "inline(checks)")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that must match a dimension key."""

    column: str
    dim_table: str
    dim: DataFrame
    dim_key: str


def orphan_keys(spark: SparkSession, fact: DataFrame, fks: Sequence[ForeignKey]) -> DataFrame:
    """Fact rows whose non-NULL foreign key matches no dimension row, per foreign key.

    `fact` should be a stored table: each key column is read and counted by itself, which costs no
    more than reading them together. Only distinct values cross the network; those are anti-joined
    with the dimension keys.
    """
    counted = None
    for fk in fks:
        values = fact.where(F.col(fk.column).isNotNull()).groupBy(F.col(fk.column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        values = values.select(F.lit(fk.column).alias("fk"), F.col("v").cast("long").alias("v"), "n")
        counted = values if counted is None else counted.unionByName(values)
    dim_keys = None
    for fk in fks:
        d = fk.dim.select(F.lit(fk.column).alias("fk"), F.col(fk.dim_key).cast("long").alias("v"))
        dim_keys = d if dim_keys is None else dim_keys.unionByName(d)
    dim_keys = dim_keys.where(F.col("v").isNotNull()).distinct()
    orphans = counted.join(dim_keys, ["fk", "v"], "left_anti").groupBy("fk").agg(F.sum("n").alias("n"))
    names = spark.createDataFrame(
        [(fk.column, fk.dim_table, i) for i, fk in enumerate(fks)],
        "foreign_key string, dim_table string, _order int",
    )
    return (
        names.join(orphans, names.foreign_key == orphans.fk, "left")
        .select(
            "foreign_key",
            "dim_table",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("orphans"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


GATE_SCHEMA = T.StructType(
    [
        T.StructField("staging_rows", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("report_rows", T.LongType()),
        T.StructField("quality_rows", T.LongType()),
        T.StructField("report_dates_out_of_window", T.LongType()),
    ]
)


class GateError(ValueError):
    """A post-load condition failed."""


def post_load_gate(
    spark: SparkSession,
    staging: DataFrame,
    fact: DataFrame,
    report: DataFrame,
    quality: DataFrame,
    report_date: str,
    window: tuple[dt.datetime, dt.datetime],
) -> DataFrame:
    """Count the four published tables and report dates outside the window, then fail at the
    first broken condition in a fixed order. Only presence is checked; FAIL statuses pass.

    The five counts are one Spark job; one row of five numbers reaches the driver.
    """
    lo, hi = window[0].date(), window[1].date()

    def measure(df: DataFrame, name: str, value: Column) -> DataFrame:
        return df.agg(F.lit(name).alias("name"), value.cast("long").alias("value"))

    out_of_window = (F.col(report_date) < F.lit(lo)) | (F.col(report_date) >= F.lit(hi))
    counts = (
        measure(staging, "staging_rows", F.count(F.lit(1)))
        .unionByName(measure(fact, "fact_rows", F.count(F.lit(1))))
        .unionByName(measure(report, "report_rows", F.count(F.lit(1))))
        .unionByName(measure(report, "report_dates_out_of_window", F.count_if(out_of_window)))
        .unionByName(measure(quality, "quality_rows", F.count(F.lit(1))))
    )
    values = {r["name"]: r["value"] for r in counts.collect()}
    failures = [
        (values["staging_rows"] == 0, "staging table is empty"),
        (values["fact_rows"] == 0, "fact_trips table is empty"),
        (values["report_rows"] == 0, "daily report is empty"),
        (values["quality_rows"] == 0, "data quality results are empty"),
        (values["report_dates_out_of_window"] > 0, "daily report has dates outside the load window"),
    ]
    for failed, message in failures:
        if failed:
            raise GateError(f"post-load check failed: {message} ({values})")
    return spark.createDataFrame([tuple(values[c] for c in GATE_SCHEMA.fieldNames())], GATE_SCHEMA)
