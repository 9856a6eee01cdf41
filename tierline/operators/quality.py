"""Data-quality rules with warn, drop and fail actions.

A rule is a named boolean predicate over a dataset's output.  A row passes only
when the predicate is TRUE, so NULL counts as a violation.  Rules are counted
over every row before any row is dropped: in an aggregation of its own, or on the
way into a table (:class:`RuleCounter`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

WARN = "warn"
DROP = "drop"
FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    action: str
    predicate: Column

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))

    def broken(self) -> Column:
        return ~self.passes()


class ExpectationFailed(RuntimeError):
    """A fail rule was violated; the dataset must not be written."""


def rules_with(rules: Iterable[Rule], action: str) -> list[Rule]:
    return [r for r in rules if r.action == action]


def keep_passing(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Rows that pass every drop rule (warn and fail rules never remove rows).

    The bare predicates are AND-ed: a filter keeps only rows where the condition
    is TRUE, which is exactly "every rule passes", and unlike a ``coalesce``
    wrapper the plain comparisons reach the Parquet scan as pushed filters.
    """
    drop = rules_with(rules, DROP)
    if not drop:
        return df
    condition = drop[0].predicate
    for rule in drop[1:]:
        condition = condition & rule.predicate
    return df.where(condition)


def violation_counts(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """One row per rule: dataset, rule, action, checked_rows, violations.

    A single pass: one global aggregate with a ``count_if`` per rule, then an
    unpivot of that one row.
    """
    aggs = [F.count(F.lit(1)).alias("checked_rows")] + [
        F.count_if(r.broken()).alias(f"v{i}") for i, r in enumerate(rules)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{r.name}', '{r.action}', v{i}" for i, r in enumerate(rules))
    return wide.select(
        F.lit(dataset).alias("dataset"),
        F.expr(f"stack({len(rules)}, {pairs}) as (rule, action, violations)"),
        F.col("checked_rows"),
    ).select("dataset", "rule", "action", "checked_rows", F.col("violations").cast("bigint"))


class RuleCounter:
    """Counts rules on the rows that pass through a write, so that they are computed only once.

    Attach it behind the last shuffle: Spark counts the tasks of a job's last stage
    once even if they are repeated, but not those of earlier stages.
    """

    def __init__(self, rules: Sequence[Rule], dataset: str):
        self.rules, self.dataset, self.seen = list(rules), dataset, Observation()

    def attached(self, df: DataFrame) -> DataFrame:
        broken = [F.count_if(r.broken()).alias(f"v{i}") for i, r in enumerate(self.rules)]
        return df.observe(self.seen, F.count(F.lit(1)).alias("checked_rows"), *broken)

    def counts(self) -> list[Row]:
        """Rows as of :func:`violation_counts`, after the write has run."""
        found = self.seen.get
        return [
            Row(dataset=self.dataset, rule=r.name, action=r.action, checked_rows=found["checked_rows"], violations=found[f"v{i}"])
            for i, r in enumerate(self.rules)
        ]


def raise_on_counts(counts: Iterable[Row], dataset: str) -> None:
    """Raise if counts of rules show a broken fail rule."""
    broken = {r["rule"]: r["violations"] for r in counts if r["action"] == FAIL and r["violations"]}
    if broken:
        raise ExpectationFailed(f"{dataset}: fail rules violated: {broken}")


def raise_on_failures(df: DataFrame, rules: Iterable[Rule], dataset: str) -> None:
    """Count fail-rule violations and raise before anything is written."""
    fail = rules_with(rules, FAIL)
    if not fail:
        return
    row = df.agg(*[F.count_if(r.broken()).alias(r.name) for r in fail]).first()
    broken = {r.name: row[r.name] for r in fail if row[r.name]}
    if broken:
        raise ExpectationFailed(f"{dataset}: fail rules violated: {broken}")


def flag_violations(df: DataFrame, rules: Sequence[Rule], column: str = "flags") -> DataFrame:
    """Add an array of the names of broken rules, in alphabetical order, to every row."""
    ordered = sorted(rules, key=lambda r: r.name)
    flags = F.filter(
        F.array(*[F.when(r.broken(), F.lit(r.name)) for r in ordered]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn(column, flags)
