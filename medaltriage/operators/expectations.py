"""Declared data-quality rules: fail, drop and report.

A rule is a name, a Spark SQL predicate and an action.  A row violates a rule when the
predicate is false or NULL.  Every check over a table is one aggregate with one
``count_if`` per rule, so all rules share a single scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from medaltriage.functions.ids import ntz_literal, time_stamp_text
from medaltriage.functions.rules import EXPECTATION_VIOLATION_PREFIX

# Rules evaluated by one aggregate; more rules take several.
RULES_AT_ONCE = 500


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "fail"

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate).cast("boolean"), F.lit(False))

    def violated(self) -> Column:
        return ~self.passes()


class ExpectationFailed(Exception):
    """Raised when fail rules are violated; ``violations`` maps rule name to row count."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        detail = ", ".join(f"{name} ({count} rows)" for name, count in violations.items())
        super().__init__(f"expectations failed: {detail}")


def load_rules(rules: DataFrame, dataset: str, actions: tuple[str, ...] | None = None) -> list[Rule]:
    """Enabled rules of ``dataset`` from a rules table, optionally of some actions only."""
    selected = rules.filter((F.col("dataset") == dataset) & F.col("enabled"))
    if actions is not None:
        selected = selected.filter(F.col("action").isin(list(actions)))
    rows = selected.select("rule_name", "predicate", "action").orderBy("rule_name").collect()
    return [Rule(r.rule_name, r.predicate, r.action) for r in rows]


def _in_groups(rules: list[Rule], evaluate: Callable[[list[Rule]], DataFrame]) -> DataFrame:
    """``evaluate``'s rows for all rules, ``RULES_AT_ONCE`` at a time."""
    return reduce(DataFrame.unionByName, [evaluate(rules[i: i + RULES_AT_ONCE]) for i in range(0, max(len(rules), 1), RULES_AT_ONCE)])


def violation_counts(df: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """Rows violating each rule, counted by aggregates over ``df``."""
    counts = {}
    for start in range(0, len(rules), RULES_AT_ONCE):
        own = rules[start: start + RULES_AT_ONCE]
        row = df.agg(*[F.count_if(r.violated()).alias(f"r{i}") for i, r in enumerate(own)]).first()
        counts |= {r.name: int(row[f"r{i}"]) for i, r in enumerate(own)}
    return counts


def expect_or_fail(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """``df`` unchanged when no row violates any rule; otherwise raise
    :class:`ExpectationFailed` naming each violated rule.  The check runs now, before
    anything downstream is written."""
    violated = {k: v for k, v in violation_counts(df, rules).items() if v > 0}
    if violated:
        raise ExpectationFailed(violated)
    return df


def expect_or_drop(df: DataFrame, rules: list[Rule],
                   observation: Observation | None = None) -> DataFrame:
    """Rows violating none of ``rules``.  With an ``Observation``, the rows dropped per
    rule are counted while the result is computed (a row breaking two rules counts for
    both)."""
    if not rules:
        return df
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("_input_rows"),
                        *[F.count_if(r.violated()).alias(r.name) for r in rules])
    # A filter drops rows whose condition is NULL, so the plain conjunction keeps exactly
    # the rows passing every rule, and Catalyst can push its parts into the scan.
    keep = F.expr(rules[0].predicate)
    for r in rules[1:]:
        keep = keep & F.expr(r.predicate)
    return df.filter(keep)


def drop_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule_name, dropped) for every rule, from one aggregate."""
    return expect_report(df, rules).select("rule_name", F.col("failed").alias("dropped"))


def expect_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule_name, action, passed, failed) for every rule, keeping all rows: one
    aggregate, then one row per rule."""
    if len(rules) > RULES_AT_ONCE:
        return _in_groups(rules, lambda own: expect_report(df, own))
    total = F.count(F.lit(1))
    counts = df.agg(total.alias("_total"),
                    *[F.count_if(r.violated()).alias(f"r{i}") for i, r in enumerate(rules)])
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                                 F.col(f"r{i}").alias("failed")) for i, r in enumerate(rules)])
    return (counts.select("_total", F.inline(entries))
            .select("rule_name", "action", (F.col("_total") - F.col("failed")).alias("passed"),
                    "failed"))


def expect_values(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Each value of ``column`` outside ``allowed`` (NULL included) with its row count."""
    return (df.filter(~F.coalesce(F.col(column).isin(allowed), F.lit(False)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def violations_to_errors(df: DataFrame, rules: list[Rule], now: dt.datetime,
                         key: str = "order_id", layer: str = "silver",
                         pipeline_name: str = "orders_refresh") -> DataFrame:
    """One error-log row per violated rule, naming how many rows broke it and the
    smallest offending key.  One aggregate over ``df`` computes every rule."""
    if not rules:
        return df.sparkSession.createDataFrame([], _VIOLATION_SCHEMA)
    if len(rules) > RULES_AT_ONCE:
        return _in_groups(rules, lambda own: violations_to_errors(df, own, now, key, layer, pipeline_name))
    aggs = []
    for i, r in enumerate(rules):
        aggs += [F.count_if(r.violated()).alias(f"c{i}"),
                 F.min(F.when(r.violated(), F.col(key))).alias(f"k{i}")]
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.predicate).alias("predicate"),
                                 F.col(f"c{i}").alias("violating_rows"),
                                 F.col(f"k{i}").cast("long").alias("example_order_id"))
                        for i, r in enumerate(rules)])
    per_rule = df.agg(*aggs).select(F.inline(entries)).filter(F.col("violating_rows") > 0)
    stamp = time_stamp_text(now)
    return per_rule.select(
        F.concat(F.lit(f"ERR_{stamp}_"), F.col("rule")).alias("error_id"),
        ntz_literal(now).alias("timestamp"),
        F.lit(pipeline_name).alias("pipeline_name"),
        F.lit(layer).alias("layer"),
        F.concat(F.lit(EXPECTATION_VIOLATION_PREFIX), F.col("rule")).alias("error_type"),
        "violating_rows", "example_order_id",
        F.lit("open").alias("status"),
        F.format_string(f"%d rows violate %s (%s); smallest {key}: %s", F.col("violating_rows"),
                        F.col("rule"), F.col("predicate"),
                        F.coalesce(F.col("example_order_id").cast("string"), F.lit("NULL")))
        .alias("error_message"),
    )


_VIOLATION_SCHEMA = ("error_id string, timestamp timestamp_ntz, pipeline_name string, layer string, "
                     "error_type string, violating_rows bigint, example_order_id bigint, "
                     "status string, error_message string")
