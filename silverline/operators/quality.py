"""Row-quality rules: routing, silver filtering, quarantine and metrics.

A rule set is an ordered list of named SQL conditions, each with a severity.
The severity and the run's quality mode decide what a violation does:

============== ============ ============ ===========
severity       mode drop    mode fail    quarantined
============== ============ ============ ===========
critical       drop         fail run     yes
business_invalid drop       drop         yes
warning        keep, count  keep, count  no
============== ============ ============ ===========

A condition that is NULL counts as violated, so no row can fall between silver
and quarantine. Rules are judged once per row, on the standardized values, and
the verdicts are kept as hidden boolean columns; silver, quarantine and metrics
are all projections of that one judged frame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.parsing import trim_spaces
from silverline.functions.region import region_of

CRITICAL = "critical"
BUSINESS_INVALID = "business_invalid"
WARNING = "warning"
SEVERITIES = (CRITICAL, BUSINESS_INVALID, WARNING)
MODES = ("drop", "fail")
SEVERITY_RANK = {WARNING: 0, BUSINESS_INVALID: 1, CRITICAL: 2}

RAW_PREFIX = "__raw_"
VERDICT_PREFIX = "__violates_"


class QualityError(ValueError):
    """A rule set or quality mode that cannot be applied."""


class QualityFailure(RuntimeError):
    """A run stopped by a critical rule in mode ``fail``.

    ``quarantine`` is the path of the run's unpublished quarantine table, if it wrote one.
    """

    def __init__(self, rule_set: str, rule_name: str, record: str | None, violations: int | None = None,
                 quarantine: str | None = None):
        self.rule_set = rule_set
        self.rule_name = rule_name
        self.record = record
        self.violations = violations
        self.quarantine = quarantine
        super().__init__(
            f"quality rule {rule_set}.{rule_name} failed"
            + (f" on {violations} rows" if violations is not None else "")
            + (f"; first violating record: {record}" if record else "")
        )


@dataclass(frozen=True)
class Rule:
    rule_set: str
    name: str
    condition: str
    severity: str
    position: int
    version: str = "1.0"

    @property
    def quarantined(self) -> bool:
        return self.severity in (CRITICAL, BUSINESS_INVALID)


def action_for(severity: str, mode: str) -> str:
    """What a violation does: ``warn``, ``drop`` or ``fail``."""
    if mode not in MODES:
        raise QualityError(f"unknown quality mode {mode!r}; expected one of {MODES}")
    if severity == CRITICAL:
        return "fail" if mode == "fail" else "drop"
    if severity == BUSINESS_INVALID:
        return "drop"
    if severity == WARNING:
        return "warn"
    raise QualityError(f"unknown severity {severity!r}; expected one of {SEVERITIES}")


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[Rule, ...]

    def __post_init__(self):
        for r in self.rules:
            action_for(r.severity, "drop")

    @classmethod
    def from_rows(cls, name: str, rows: Sequence[Mapping]) -> RuleSet:
        rules = [
            Rule(r["rule_set"], r["rule_name"], r["condition"], r["severity"], int(r["position"]),
                 r.get("rule_version") or "1.0")
            for r in rows if r["rule_set"] == name
        ]
        return cls(name, tuple(sorted(rules, key=lambda r: (r.position, r.name))))

    @classmethod
    def from_table(cls, rules_df: DataFrame, name: str) -> RuleSet:
        """Load one rule set from a rules table (a small configuration table)."""
        rows = [r.asDict() for r in rules_df.filter(F.col("rule_set") == name).collect()]
        return cls.from_rows(name, rows)

    def changed(self, conditions: Mapping[str, str]) -> RuleSet:
        """The same rules with other conditions, given by ``rule set.rule name``."""
        return RuleSet(self.name, tuple(
            replace(r, condition=conditions.get(f"{r.rule_set}.{r.name}", r.condition)) for r in self.rules))

    @property
    def quarantine_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.quarantined)

    @property
    def warning_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.severity == WARNING)


def violation(rule: Rule) -> Column:
    """TRUE when the row violates the rule; a NULL condition is a violation."""
    return ~F.coalesce(F.expr(rule.condition), F.lit(False))


@dataclass(frozen=True)
class Entity:
    """How one entity is standardized before its rules are judged."""

    name: str
    silver_table: str
    id_column: str
    trimmed: tuple[str, ...] = ()
    region_from: str | None = "city"

    def standardize(self, df: DataFrame) -> DataFrame:
        """Trim the entity's text columns (spaces only); all else unchanged."""
        if not self.trimmed:
            return df
        return df.withColumns({c: trim_spaces(c) for c in self.trimmed})


CUSTOMERS = Entity("customers", "customers_silver", "customer_id", trimmed=("customer_name", "city"))
ORDERS = Entity("orders", "orders_silver", "order_id")


def _verdict(i: int) -> str:
    return f"{VERDICT_PREFIX}{i}"


def judge(bronze: DataFrame, entity: Entity, rules: RuleSet) -> DataFrame:
    """Standardize, add region, and attach one hidden verdict column per rule.

    The raw values of trimmed columns are kept in hidden columns so quarantine
    can report rows exactly as they arrived.
    """
    raw_copies = [F.col(c).alias(RAW_PREFIX + c) for c in entity.trimmed]
    std = entity.standardize(bronze.select("*", *raw_copies))
    if entity.region_from:
        std = std.withColumn("region", region_of(entity.region_from))
    return std.withColumns({_verdict(i): violation(r) for i, r in enumerate(rules.rules)})


def _hidden(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(VERDICT_PREFIX) or c.startswith(RAW_PREFIX)]


def _any(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def _record_json(df: DataFrame) -> Column:
    visible = [c for c in df.columns if c not in _hidden(df)]
    return F.to_json(F.struct(*[F.col(c) for c in visible]))


def keep_condition(judged: DataFrame, rules: RuleSet, mode: str) -> Column:
    """Filter predicate for silver. In mode ``fail`` a critical violation raises
    inside the filter, before any drop rule can hide it."""
    branches = None
    fails = [(i, r) for i, r in enumerate(rules.rules) if action_for(r.severity, mode) == "fail"]
    drops = [i for i, r in enumerate(rules.rules) if action_for(r.severity, mode) == "drop"]
    record = _record_json(judged)
    for i, r in fails:
        msg = F.concat(F.lit(f"quality rule {rules.name}.{r.name} ({r.severity}) failed for record "), record)
        cond = F.col(_verdict(i))
        branches = F.when(cond, F.raise_error(msg)) if branches is None else branches.when(cond, F.raise_error(msg))
    dropped = _any([F.col(_verdict(i)) for i in drops])
    if branches is None:
        return ~dropped
    return branches.when(dropped, F.lit(False)).otherwise(F.lit(True))


def silver_rows(judged: DataFrame, rules: RuleSet, mode: str = "drop") -> DataFrame:
    """Rows every drop (and fail) rule accepts; warning rules never remove a row."""
    return judged.filter(keep_condition(judged, rules, mode)).drop(*_hidden(judged))


def rejection_columns(rules: RuleSet) -> tuple[Column, dict[str, Column]]:
    """(any quarantined rule failed, {reason, severity, version}) over verdict columns."""
    q = [(i, r) for i, r in enumerate(rules.rules) if r.quarantined]
    failed = _any([F.col(_verdict(i)) for i, _ in q])
    reason = F.concat_ws(", ", *[F.when(F.col(_verdict(i)), F.lit(r.name.upper())) for i, r in q])
    by_rank = sorted(q, key=lambda ir: -SEVERITY_RANK[ir[1].severity])
    severity = F.coalesce(*[F.when(F.col(_verdict(i)), F.lit(r.severity)) for i, r in by_rank]) if q else F.lit(None)
    version = F.coalesce(*[F.when(F.col(_verdict(i)), F.lit(r.version)) for i, r in q]) if q else F.lit(None)
    return failed, {
        "rejection_reason": reason,
        "rejection_severity": severity.cast("string"),
        "rule_version": version.cast("string"),
    }


def rejected_rows(judged: DataFrame, entity: Entity, rules: RuleSet) -> DataFrame:
    """Rows failing any quarantined rule, with their raw values and the reasons.

    ``rejection_reason`` lists every failed rule, upper-cased, in rule order;
    ``rejection_severity`` is the highest failed severity; ``rule_version`` the
    version of the first failed rule.
    """
    failed, reasons = rejection_columns(rules)
    restored = {c: F.col(RAW_PREFIX + c) for c in entity.trimmed}
    out = judged.filter(failed).withColumns(restored).withColumns(reasons)
    drop = _hidden(judged) + (["region"] if entity.region_from else [])
    return out.drop(*drop)


def violation_aggregates(rules: RuleSet, only: Callable[[Rule], bool] = lambda r: True) -> list[Column]:
    """One ``count_if`` per selected rule over a judged frame, named by rule."""
    return [
        F.count_if(F.col(_verdict(i))).alias(r.name)
        for i, r in enumerate(rules.rules) if only(r)
    ]


def warned_condition(rules: RuleSet) -> Column:
    """TRUE for a judged row that violates at least one warning rule."""
    return _any([F.col(_verdict(i)) for i, r in enumerate(rules.rules) if r.severity == WARNING])


def first_violation(judged: DataFrame, rules: RuleSet, rule: Rule) -> str | None:
    """JSON text of one record violating ``rule`` (for error messages)."""
    i = rules.rules.index(rule)
    row = judged.filter(F.col(_verdict(i))).select(_record_json(judged).alias("r")).limit(1).collect()
    return row[0]["r"] if row else None
