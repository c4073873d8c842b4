"""Declarative data-quality checks compiled into Spark aggregations.

A ``Check`` binds a rule to a column of an entity. Row rules classify every
(in-scope) row as success, failed or null; table rules count violations and
pass when there are none. ``run_suite`` evaluates all checks of an entity:

* every row rule, freshness rule and share rule is folded into ONE
  aggregation, so the entity is scanned once for all of them;
* each duplicate rule is one map-side-combined ``groupBy(column).count()``;
* a user statement is a query over the entity (named ``data``) whose rows
  are the violations.

The summary has one row per check, ready to append to a results table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataloom.functions.dates import parse_iso_date
from dataloom.functions.text import (DECIMAL_TEXT_PATTERN, EMAIL_SHAPE_PATTERN, SSN_PATTERN,
                                     has_text)
from dataloom.operators.joins import mark_membership
from dataloom.sources.load_sql import apply_sql

ROW_KINDS = ("not_null", "not_blank", "regex", "in_set", "sign", "expr", "member")
TABLE_KINDS = ("unique", "fresh", "share", "statement")

SUMMARY_COLUMNS = ["binding_id", "rule_id", "column_id", "dimension", "rows_checked",
                   "success_count", "failed_count", "null_count", "violation_count", "passed"]

@dataclass(frozen=True)
class Check:
    """One rule bound to one column.

    ``column_id`` is the column the result reports; ``column`` is the column
    (or nested path) the rule evaluates, which defaults to ``column_id``.
    ``row_filter`` is a SQL predicate narrowing the rows in scope.
    """
    binding_id: str
    rule_id: str
    column_id: str
    dimension: str
    kind: str
    column: str | None = None
    params: dict = field(default_factory=dict, hash=False, compare=False)
    row_filter: str | None = None

    @property
    def target(self) -> str:
        return self.column or self.column_id

    @property
    def is_row_rule(self) -> bool:
        return self.kind in ROW_KINDS


# ---------------------------------------------------------------- rule constructors

def not_null(binding: str, column: str, dimension: str = "completeness", **kw) -> Check:
    return Check(binding, "NOT_NULL", column, dimension, "not_null", **kw)


def not_blank(binding: str, column: str, dimension: str = "completeness", **kw) -> Check:
    return Check(binding, "NOT_BLANK", column, dimension, "not_blank", **kw)


def no_duplicates(binding: str, column_id: str, column: str | None = None, columns: Sequence[str] = (), **kw) -> Check:
    """No value recurs; with ``columns``, no group of their values, all non-null, does."""
    return Check(binding, "NO_DUPLICATES_IN_COLUMN_GROUPS", column_id, "duplication", "unique",
                 column=column, params={"columns": list(columns)}, **kw)


def fresh(column_id: str, date_column: str, days: int = 1, binding: str = "NO_DELAYED_INGESTION_DAY_LEVEL",
          rule: str = "NO_DELAYED_INGESTION_DAY_LEVEL", **kw) -> Check:
    return Check(binding, rule, column_id, "timeliness", "fresh",
                 params={"date_column": date_column, "days": days}, **kw)


def matches(binding: str, rule: str, column: str, pattern: str, dimension: str = "conformance", **kw) -> Check:
    return Check(binding, rule, column, dimension, "regex", params={"pattern": pattern}, **kw)


def valid_email(column: str = "email", binding: str = "VALID_EMAIL") -> Check:
    return matches(binding, "VALID_EMAIL", column, EMAIL_SHAPE_PATTERN)


def valid_ssn(column: str = "ssn", binding: str = "VALID_SSN") -> Check:
    return matches(binding, "VALID_SSN", column, SSN_PATTERN)


def in_set(binding: str, rule: str, column: str, values: Sequence[str], dimension: str = "integrity") -> Check:
    return Check(binding, rule, column, dimension, "in_set", params={"values": list(values)})


def sign(binding: str, rule: str, column: str, allow_zero: bool, dimension: str = "correctness") -> Check:
    return Check(binding, rule, column, dimension, "sign", params={"allow_zero": allow_zero})


def share_in(binding: str, rule: str, column: str, values: Sequence[str], tolerance_pct: float,
             dimension: str = "accuracy") -> Check:
    return Check(binding, rule, column, dimension, "share",
                 params={"values": list(values), "tolerance_pct": tolerance_pct})


def member_of(binding: str, rule: str, column: str, reference: DataFrame, ref_column: str,
              dimension: str = "integrity") -> Check:
    return Check(binding, rule, column, dimension, "member",
                 params={"reference": reference, "ref_column": ref_column})


def custom_expr(binding: str, rule: str, column: str, template: str, dimension: str, **args) -> Check:
    """A row rule from a SQL expression template with ``$column`` and named ``$arguments``."""
    return Check(binding, rule, column, dimension, "expr", params={"template": template, "args": args})


def custom_statement(binding: str, rule: str, column_id: str, statement: str, dimension: str, **args) -> Check:
    """A table rule: a query over the relation ``data``, with named ``$arguments``, whose rows are violations."""
    return Check(binding, rule, column_id, dimension, "statement",
                 params={"statement": render_template(statement, column_id, args)})


# ---------------------------------------------------------------- compilation

def quote_path(path: str) -> str:
    """A column path with every part back-quoted, for SQL text."""
    return ".".join(f"`{p}`" for p in path.split("."))


def render_template(template: str, column: str, args: dict) -> str:
    """``$column`` and the named arguments replaced textually; any other ``$`` stays, such as a pattern's end."""
    known = {"column": quote_path(column), **{k: str(v) for k, v in args.items()}}
    names = "|".join(sorted(map(re.escape, known), key=len, reverse=True))
    return re.sub(rf"\$({names})\b", lambda found: known[found[1]], template)


def row_outcome(check: Check, member_flag: str | None = None) -> Column:
    """True for success, false for failed, null for a null value."""
    value = F.col(check.target)
    if check.kind == "not_null":
        return value.isNotNull()
    if check.kind == "not_blank":
        return has_text(value)
    if check.kind == "regex":
        return value.rlike(check.params["pattern"])
    if check.kind == "in_set":
        return value.isin(check.params["values"])
    if check.kind == "sign":
        number = value.try_cast("double")
        holds = number >= 0 if check.params["allow_zero"] else number > 0
        return F.when(value.isNull(), F.lit(None).cast("boolean")) \
            .when(~value.rlike(DECIMAL_TEXT_PATTERN), F.lit(False)).otherwise(holds)
    if check.kind == "expr":
        return F.expr(render_template(check.params["template"], check.target, check.params["args"])) \
            .cast("boolean")
    if check.kind == "member":
        return F.col(member_flag)
    raise ValueError(f"not a row rule: {check.kind}")


def _in_scope(check: Check) -> Column:
    return F.expr(check.row_filter) if check.row_filter else F.lit(True)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def run_suite(df: DataFrame, checks: Sequence[Check], as_of: str) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return one summary row per check."""
    return run_suite_on_dates(df, checks, [as_of]).select(*SUMMARY_COLUMNS)


def run_suite_on_dates(df: DataFrame, checks: Sequence[Check], dates: Sequence[str]) -> DataFrame:
    """The summary of ``checks`` for a run on each of ``dates``, told apart by the text column ``as_of``.

    All runs see the same rows and only freshness depends on the date, so the
    rows are read and counted once, however many dates there are.
    """
    for c in checks:
        if c.kind not in ROW_KINDS + TABLE_KINDS:
            raise ValueError(f"unknown rule kind {c.kind!r}")
    # Resolve every referenced column now, so an unknown path raises before any work.
    for c in checks:
        if c.kind not in ("statement", "expr"):
            df.select(F.col(c.target))

    data = df
    flags = {}
    for i, c in enumerate(checks):
        if c.kind == "member":
            flags[i] = f"__member_{i}"
            data = mark_membership(data, c.target, c.params["reference"], c.params["ref_column"], flags[i])

    fused = [i for i, c in enumerate(checks) if c.is_row_rule or c.kind in ("fresh", "share")]
    aggs = []
    for i in fused:
        c = checks[i]
        scope = _in_scope(c)
        aggs.append(_count_if(scope).alias(f"rows_{i}"))
        if c.is_row_rule:
            outcome = row_outcome(c, flags.get(i))
            aggs += [_count_if(scope & outcome).alias(f"ok_{i}"),
                     _count_if(scope & ~outcome).alias(f"bad_{i}"),
                     _count_if(scope & outcome.isNull()).alias(f"null_{i}")]
        elif c.kind == "fresh":
            day = c.params["date_column"]
            as_date = parse_iso_date(day) if dict(data.dtypes).get(day) == "string" else F.col(day)
            for k, as_of in enumerate(dates):
                cutoff = F.date_sub(F.lit(as_of).cast("date"), int(c.params["days"]))
                aggs.append(_count_if(scope & (as_date >= cutoff)).alias(f"ok_{i}_{k}"))
        else:
            aggs.append(_count_if(scope & F.col(c.target).isin(c.params["values"])).alias(f"ok_{i}"))

    parts = []
    if fused:
        summary = data.agg(*aggs)
        rows = []
        for (k, as_of), i in product(enumerate(dates), fused):
            c = checks[i]
            total = F.col(f"rows_{i}")
            if c.is_row_rule:
                ok, bad, nul = F.col(f"ok_{i}"), F.col(f"bad_{i}"), F.col(f"null_{i}")
                violations = F.lit(None).cast("bigint")
                passed = bad == 0
            elif c.kind == "fresh":
                ok = bad = nul = F.lit(None).cast("bigint")
                violations = F.when(F.col(f"ok_{i}_{k}") == 0, 1).otherwise(0).cast("bigint")
                passed = violations == 0
            else:
                ok = bad = nul = F.lit(None).cast("bigint")
                threshold = 1.0 - float(c.params["tolerance_pct"]) / 100.0
                share = F.try_divide(F.col(f"ok_{i}").cast("double"), total.cast("double"))
                violations = F.when(F.coalesce(share, F.lit(float("inf"))) < threshold, 1) \
                    .otherwise(0).cast("bigint")
                passed = violations == 0
            rows.append(F.struct(
                F.lit(as_of).alias("as_of"), F.lit(c.binding_id).alias("binding_id"), F.lit(c.rule_id).alias("rule_id"),
                F.lit(c.column_id).alias("column_id"), F.lit(c.dimension).alias("dimension"),
                total.cast("bigint").alias("rows_checked"), ok.cast("bigint").alias("success_count"),
                bad.cast("bigint").alias("failed_count"), nul.cast("bigint").alias("null_count"),
                violations.alias("violation_count"), passed.alias("passed")))
        parts.append(summary.select(F.inline(F.array(*rows))))

    every_date = F.explode(F.array(*[F.lit(as_of) for as_of in dates]))
    for c in checks:
        if c.kind == "unique":
            parts.append(_table_summary(c, _duplicate_counts(df, c)).withColumn("as_of", every_date))
        elif c.kind == "statement":
            parts.append(_table_summary(c, _statement_counts(df, c)).withColumn("as_of", every_date))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("as_of", *SUMMARY_COLUMNS)


def _scoped(df: DataFrame, c: Check) -> DataFrame:
    return df.where(_in_scope(c)) if c.row_filter else df


def _unique_value(c: Check) -> Column:
    """What must not recur: the column's value, or the values of a column group as one text."""
    columns = [F.col(name) for name in c.params.get("columns", ())]
    if not columns:
        return F.col(c.target)
    filled = columns[0].isNotNull()
    for column in columns[1:]:
        filled = filled & column.isNotNull()
    return F.when(filled, F.to_json(F.struct(*columns)))


def _duplicate_counts(df: DataFrame, c: Check) -> DataFrame:
    """Rows in scope and rows whose non-null value recurs, from one map-side-combined group count."""
    counts = (_scoped(df, c).groupBy(_unique_value(c).alias("__v"))
              .agg(F.count(F.lit(1)).alias("__n")))
    repeated = F.when(F.col("__v").isNotNull() & (F.col("__n") > 1), F.col("__n"))
    return counts.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows_checked"),
                      F.coalesce(F.sum(repeated), F.lit(0)).alias("violations"))


def statement_rows(df: DataFrame, statement: str) -> DataFrame:
    """The rows a user statement returns over ``df``, which the statement names ``data``."""
    return apply_sql(df, statement, "data")


def _statement_counts(df: DataFrame, c: Check) -> DataFrame:
    scoped = _scoped(df, c)
    rows = scoped.agg(F.count(F.lit(1)).alias("rows_checked"), F.lit(0).cast("bigint").alias("violations"))
    bad = statement_rows(scoped, c.params["statement"]).agg(
        F.lit(0).cast("bigint").alias("rows_checked"), F.count(F.lit(1)).alias("violations"))
    return rows.unionByName(bad).agg(F.sum("rows_checked").alias("rows_checked"),
                                     F.sum("violations").alias("violations"))


def _table_summary(c: Check, counts: DataFrame) -> DataFrame:
    v = F.col("violations").cast("bigint")
    return counts.select(
        F.lit(c.binding_id).alias("binding_id"), F.lit(c.rule_id).alias("rule_id"),
        F.lit(c.column_id).alias("column_id"), F.lit(c.dimension).alias("dimension"),
        F.col("rows_checked").cast("bigint").alias("rows_checked"),
        F.lit(None).cast("bigint").alias("success_count"), F.lit(None).cast("bigint").alias("failed_count"),
        F.lit(None).cast("bigint").alias("null_count"), v.alias("violation_count"), (v == 0).alias("passed"))


def with_run(summary: DataFrame, entity: str, run_id: str | None = None, run_ts: str | None = None) -> DataFrame:
    """The summary with the run id, run timestamp and entity of the results table."""
    run_id = run_id or uuid.uuid4().hex
    ts = F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp()
    return summary.select(F.lit(run_id).alias("run_id"), ts.alias("run_ts"), F.lit(entity).alias("entity"),
                          *SUMMARY_COLUMNS)


# ---------------------------------------------------------------- history of a suite over run dates

def run_suite_history(df: DataFrame, checks: Sequence[Check], date_column: str,
                      run_dates: Sequence[str]) -> DataFrame:
    """The suite as it would have reported on each run date R, over the rows dated before R.

    Instead of re-running the suite once per run date, every count is
    aggregated once per data day (``summarize_days``) and accumulated over days
    (``accumulate_days``). Rows whose date is not a valid date are never in
    scope. Statement rules are not supported here.
    """
    return accumulate_days(*summarize_days(df, checks, date_column), checks, run_dates)


def summarize_days(df: DataFrame, checks: Sequence[Check], date_column: str) -> tuple[DataFrame, DataFrame]:
    """What each day's rows add to a suite's counts; summaries of different days can be united.

    The first table has one row per day, with the counts of every check. The
    second has ``__rule, __v, __key, __n``: how often a day holds each value
    that a uniqueness rule looks at.
    """
    if any(c.kind == "statement" for c in checks):
        raise ValueError("statement rules cannot be accumulated over run dates")
    raw_day = F.col(date_column)
    day = parse_iso_date(raw_day) if dict(df.dtypes).get(date_column) == "string" else raw_day.cast("date")
    data = (df.withColumn("__day", day).where(F.col("__day").isNotNull())
            .withColumn("__key", F.datediff(F.col("__day"), F.lit("1970-01-01").cast("date"))))
    flags = {}
    for i, c in enumerate(checks):
        if c.kind == "member":
            flags[i] = f"__member_{i}"
            data = mark_membership(data, c.target, c.params["reference"], c.params["ref_column"], flags[i])

    aggs = []
    for i, c in enumerate(checks):
        scope = _in_scope(c)
        aggs.append(_count_if(scope).alias(f"rows_{i}"))
        if c.is_row_rule:
            outcome = row_outcome(c, flags.get(i))
            aggs += [_count_if(scope & outcome).alias(f"ok_{i}"), _count_if(scope & ~outcome).alias(f"bad_{i}"),
                     _count_if(scope & outcome.isNull()).alias(f"null_{i}")]
        elif c.kind == "share":
            aggs.append(_count_if(scope & F.col(c.target).isin(c.params["values"])).alias(f"ok_{i}"))
    # All uniqueness rules share one pass over (rule, value) pairs.
    pairs = [F.struct(F.lit(i).alias("__rule"), F.when(_in_scope(c), _unique_value(c)).cast("string").alias("__v"))
             for i, c in enumerate(checks) if c.kind == "unique"]
    nothing = F.array().cast("array<struct<__rule:int,__v:string>>")
    values = (data.select("__key", F.inline(F.array(*pairs) if pairs else nothing)).where(F.col("__v").isNotNull())
              .groupBy("__rule", "__v", "__key").agg(F.count(F.lit(1)).alias("__n")))
    return data.groupBy("__key").agg(*aggs), values


def accumulate_days(per_day: DataFrame, values: DataFrame, checks: Sequence[Check], run_dates: Sequence[str]) -> DataFrame:
    """The suite's report on each run date from the summaries of days (see ``summarize_days``).

    Windows run over the small per-day table (one row per calendar day, however
    large the feed): row rules and shares are running sums, freshness is a sum
    over the ``days`` days before R, and duplicates are tracked per value as
    running counts whose changes are summed per day.
    """
    keys = sorted(_day_number(d) for d in run_dates)
    spark = per_day.sparkSession
    table = per_day.where(F.col("__key") < keys[-1]).withColumn("__spine", F.lit(False))
    unique = [i for i, c in enumerate(checks) if c.kind == "unique"]
    if unique:
        w = Window.partitionBy("__rule", "__v").orderBy("__key")
        running = (values.where(F.col("__key") < keys[-1])
                   .withColumn("__c", F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                   .withColumn("__next", F.lead("__key").over(w))
                   .where(F.col("__c") >= 2))
        changes = running.select("__rule", F.inline(F.array(
            F.struct((F.col("__key") + 1).alias("__key"), F.col("__c").alias("__d")),
            F.struct((F.col("__next") + 1).alias("__key"), (-F.col("__c")).alias("__d")))))
        deltas = changes.where(F.col("__key").isNotNull()).groupBy("__key").agg(
            *[F.sum(F.when(F.col("__rule") == i, F.col("__d"))).alias(f"dup_{i}") for i in unique])
        table = table.unionByName(deltas.withColumn("__spine", F.lit(False)), allowMissingColumns=True)

    spine = spark.range(keys[0], keys[-1] + 1).where(F.col("id").isin(keys)) \
        .select(F.col("id").cast("int").alias("__key"), F.lit(True).alias("__spine"))
    table = table.unionByName(spine, allowMissingColumns=True).fillna(0)

    order = Window.orderBy("__key")
    before = order.rangeBetween(Window.unboundedPreceding, -1)
    upto = order.rangeBetween(Window.unboundedPreceding, 0)
    sums = {}
    for i, c in enumerate(checks):
        sums[f"rows_{i}"] = F.sum(f"rows_{i}").over(before)
        if c.is_row_rule:
            for k in ("ok", "bad", "null"):
                sums[f"{k}_{i}"] = F.sum(f"{k}_{i}").over(before)
        elif c.kind == "share":
            sums[f"ok_{i}"] = F.sum(f"ok_{i}").over(before)
        elif c.kind == "fresh":
            days = int(c.params["days"])
            sums[f"ok_{i}"] = F.sum(f"rows_{i}").over(order.rangeBetween(-days, -1))
        elif c.kind == "unique":
            sums[f"dup_{i}"] = F.sum(f"dup_{i}").over(upto)
    accumulated = table.select("__key", "__spine", *[v.alias(k) for k, v in sums.items()]) \
        .where(F.col("__spine"))

    rows = []
    for i, c in enumerate(checks):
        total = F.coalesce(F.col(f"rows_{i}"), F.lit(0)).cast("bigint")
        none = F.lit(None).cast("bigint")
        if c.is_row_rule:
            ok, bad, nul = (F.coalesce(F.col(f"{k}_{i}"), F.lit(0)).cast("bigint") for k in ("ok", "bad", "null"))
            violations, passed = none, bad == 0
        else:
            ok = bad = nul = none
            if c.kind == "fresh":
                violations = F.when(F.coalesce(F.col(f"ok_{i}"), F.lit(0)) == 0, 1).otherwise(0)
            elif c.kind == "share":
                threshold = 1.0 - float(c.params["tolerance_pct"]) / 100.0
                share = F.try_divide(F.col(f"ok_{i}").cast("double"), total.cast("double"))
                violations = F.when(F.coalesce(share, F.lit(float("inf"))) < threshold, 1).otherwise(0)
            else:
                violations = F.coalesce(F.col(f"dup_{i}"), F.lit(0))
            violations = violations.cast("bigint")
            passed = violations == 0
        rows.append(F.struct(
            F.lit(c.binding_id).alias("binding_id"), F.lit(c.rule_id).alias("rule_id"),
            F.lit(c.column_id).alias("column_id"), F.lit(c.dimension).alias("dimension"),
            total.alias("rows_checked"), ok.alias("success_count"), bad.alias("failed_count"),
            nul.alias("null_count"), violations.alias("violation_count"), passed.alias("passed")))
    return accumulated.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("__key")).alias("run_date"),
        F.inline(F.array(*rows)))


def _day_number(date: str) -> int:
    import datetime as _dt
    return (_dt.date.fromisoformat(date) - _dt.date(1970, 1, 1)).days


# ---------------------------------------------------------------- scoring

# Rule dimensions renamed to the quality tag's field names.
TAG_DIMENSIONS = {"duplication": "uniqueness", "conformance": "conformity"}


def check_scores(summary: DataFrame) -> DataFrame:
    """Add ``score`` per check and the tag's dimension name.

    A row check scores 100 * success / (success + failed), null if both are 0;
    a table check (it has a violation count) scores 100 if it passed, else 0.
    """
    judged = F.col("success_count") + F.col("failed_count")
    row_score = F.when(judged > 0, F.col("success_count") * 100.0 / judged)
    table_score = F.when(F.col("passed"), F.lit(100.0)).otherwise(F.lit(0.0))
    mapping = F.create_map(*[F.lit(x) for kv in TAG_DIMENSIONS.items() for x in kv])
    return summary.withColumn("score", F.when(F.col("violation_count").isNull(), row_score).otherwise(table_score)) \
        .withColumn("tag_dimension", F.coalesce(F.try_element_at(mapping, F.col("dimension")), F.col("dimension")))
