"""Reconciliation of daily case counts with daily test counts per state.

Inputs are "warehouse rows": cases with ``case_date`` (day-first rule) and
tests with ``test_date`` (month-first rule); rows whose date did not parse are
kept but never line up on a day. States compare exactly as stored.

The counting queries never materialise case-test pairs: each side is first
reduced to counts per state and day (or per state, day and figure), and the
pair counts are products of those counts. Only the jobs whose output *is* the
pairs (:func:`align_daily`, :func:`pair_by_state`, :func:`case_timeline`)
produce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.skew import gridded_pairs
from strata.sources.catalog import update_where


def _case_days(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("case_date").isNotNull())


def _test_days(tests: DataFrame) -> DataFrame:
    return tests.where(F.col("test_date").isNotNull())


def align_daily(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """One row per case row and test row of the same state and day.

    Columns ``dates, cured, deaths, confirmed, state, total_samples, negative,
    positive``; repeated rows of a state-day multiply.
    """
    c = _case_days(cases).select("state", F.col("case_date").alias("dates"), "cured", "deaths", "confirmed")
    t = _test_days(tests).select("state", F.col("test_date").alias("dates"), "total_samples", "negative", "positive")
    return c.join(t, ["state", "dates"], "inner").select(
        "dates", "cured", "deaths", "confirmed", "state", "total_samples", "negative", "positive"
    )


def pair_by_state(cases: DataFrame, tests: DataFrame, pairs_per_task: int = 1_000_000) -> DataFrame:
    """Every case row paired with every test row of the same state.

    The output is quadratic per state by definition. Both sides of a state are
    dealt into blocks, so a state holding a large share of the rows is spread over
    many tasks of about ``pairs_per_task`` pairs each (see
    :func:`strata.operators.skew.gridded_pairs`).
    """
    c = cases.select("state", "confirmed", "case_date", F.col("sno").alias("_row"))
    t = tests.select("state", "positive", "test_date", F.col("seq").alias("_test"))
    return gridded_pairs(c, t, "state", "_row", "_test", pairs_per_task).select(
        "confirmed", "positive", "state", "case_date", "test_date"
    )


def _pair_counts(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Per state and day: number of case rows x number of test rows."""
    c = _case_days(cases).groupBy("state", F.col("case_date").alias("dates")).agg(F.count(F.lit(1)).alias("_m"))
    t = _test_days(tests).groupBy("state", F.col("test_date").alias("dates")).agg(F.count(F.lit(1)).alias("_n"))
    return c.join(t, ["state", "dates"]).select("state", "dates", (F.col("_m") * F.col("_n")).alias("_pairs"))


def _agreeing_pair_counts(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Per state and day: pairs whose confirmed equals positive (both non-NULL)."""
    c = (_case_days(cases).where(F.col("confirmed").isNotNull())
         .groupBy("state", F.col("case_date").alias("dates"), F.col("confirmed").alias("_v"))
         .agg(F.count(F.lit(1)).alias("_m")))
    t = (_test_days(tests).where(F.col("positive").isNotNull())
         .groupBy("state", F.col("test_date").alias("dates"), F.col("positive").alias("_v"))
         .agg(F.count(F.lit(1)).alias("_n")))
    return c.join(t, ["state", "dates", "_v"]).select("state", (F.col("_m") * F.col("_n")).alias("_agree"))


def overlap_counts(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Per state with any same-day pair: ``n_rows``, the number of pairs."""
    return _pair_counts(cases, tests).groupBy("state").agg(F.sum("_pairs").alias("n_rows"))


def agreement_counts(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Per state with any agreeing same-day pair: ``n_rows``, their number."""
    return _agreeing_pair_counts(cases, tests).groupBy("state").agg(F.sum("_agree").alias("n_rows"))


def consistency_ranking(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Per state with any same-day pair: ``n_rows`` and ``consistent`` pairs
    (0 when none agree), ordered by ``consistent`` descending."""
    agree = agreement_counts(cases, tests).withColumnRenamed("n_rows", "consistent")
    return (
        overlap_counts(cases, tests)
        .join(agree, "state", "left")
        .select("state", "n_rows", F.coalesce("consistent", F.lit(0)).cast("bigint").alias("consistent"))
        .orderBy(F.desc("consistent"))
    )


def _state_sums(cases: DataFrame, tests: DataFrame) -> DataFrame:
    c = cases.groupBy("state").agg(F.sum("confirmed").alias("_conf"), F.count(F.lit(1)).alias("_cases"))
    t = tests.groupBy("state").agg(F.sum("total_samples").alias("_samples"), F.count(F.lit(1)).alias("_tests"))
    return c.join(t, "state", "inner")


def joined_state_totals(cases: DataFrame, tests: DataFrame, weighted: bool = True) -> DataFrame:
    """Per state present in both tables: ``k`` (confirmed) and ``total_samples``.

    ``weighted=True`` gives the totals of the state-only pairing of case and
    test rows (each side's sum times the other side's row count), computed
    from per-state sums without forming the pairs; ``weighted=False`` gives the
    plain sums. Ordered by ``k`` descending.
    """
    s = _state_sums(cases, tests)
    if weighted:
        k = F.col("_conf") * F.col("_tests")
        samples = F.col("_samples") * F.col("_cases")
    else:
        k, samples = F.col("_conf"), F.col("_samples")
    return s.select("state", k.cast("bigint").alias("k"), samples.cast("bigint").alias("total_samples")).orderBy(
        F.desc("k")
    )


def case_timeline(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """``state, confirmed, dates`` for each same-day pair, by state then date.

    A case row matched by n test rows appears n times; the test side is
    reduced to a count per state-day before the join.
    """
    c = _case_days(cases).select("state", "confirmed", F.col("case_date").alias("dates"))
    t = _test_days(tests).groupBy("state", F.col("test_date").alias("dates")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        c.join(t, ["state", "dates"])
        .select("state", "confirmed", "dates", F.explode(F.array_repeat(F.lit(True), F.col("_n").cast("int"))).alias("_x"))
        .drop("_x")
        .orderBy("state", "dates")
    )


def state_summary(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Per state in either table: rows, rows with a bad date, same-day pairs
    and agreeing pairs (0 when none)."""
    c = cases.groupBy("state").agg(
        F.count(F.lit(1)).alias("case_rows"), F.count_if(F.col("case_date").isNull()).alias("bad_case_dates")
    )
    t = tests.groupBy("state").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("test_date").isNull()).alias("bad_test_dates")
    )
    joined = overlap_counts(cases, tests).withColumnRenamed("n_rows", "joined_rows")
    agree = agreement_counts(cases, tests).withColumnRenamed("n_rows", "consistent_rows")
    out = c.join(t, "state", "full").join(joined, "state", "left").join(agree, "state", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "state",
        *[F.coalesce(F.col(n), zero).alias(n) for n in (
            "case_rows", "test_rows", "bad_case_dates", "bad_test_dates", "joined_rows", "consistent_rows")],
    )


def load_audit(df: DataFrame, key: str, date_col: str, parsed: str, table_name: str) -> DataFrame:
    """Load checks of one table: rows, NULL keys, repeated keys, NULL date
    strings, date strings the rule rejects, and repeated (state, day) pairs.

    Two aggregations (per key, per state and day) each end in one row; the two
    rows are combined by a union and a final aggregate.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(date_col).isNull()).alias("_null_dates"),
        F.count_if(F.col(date_col).isNotNull() & F.col(parsed).isNull()).alias("_bad_dates"),
    )
    keyed = per_key.agg(
        F.sum("_n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        F.sum("_null_dates").alias("null_dates"),
        F.sum("_bad_dates").alias("bad_dates"),
        F.lit(None).cast("bigint").alias("repeated_state_days"),
    )
    days = (
        df.where(F.col(parsed).isNotNull()).groupBy("state", parsed).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("repeated_state_days"))
    )
    metrics = ["row_count", "null_keys", "repeated_keys", "null_dates", "bad_dates", "repeated_state_days"]
    both = keyed.unionByName(days, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]).select(
        F.lit(table_name).alias("table_name"), *metrics
    )


def latest_per_key(target: DataFrame, updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge ``updates`` into ``target`` keyed by ``keys``.

    Of all rows of a key, in the target and in the updates, the one with the
    largest ``order`` wins, an update before an equal target row. So an older
    update never replaces a newer row, and merging the same updates again leaves
    the result unchanged. A partial aggregate reduces a hot key before the shuffle.
    """
    cols = target.columns
    rest = [c for c in cols if c not in keys and c != order]
    both = target.withColumn("_new", F.lit(False)).unionByName(updates.select(*cols).withColumn("_new", F.lit(True)))
    best = both.groupBy(*keys).agg(F.max(F.struct(order, "_new", *rest)).alias("_best"))
    return best.select(*[F.col(c if c in keys else f"_best.{c}").alias(c) for c in cols])


def daily_increase(days: DataFrame, key: str = "state", date: str = "case_date", value: str = "confirmed",
                   name: str = "new_confirmed") -> DataFrame:
    """Per key, the change of a cumulative ``value`` from the key's previous day.

    ``days`` holds one row per key and day, so a key's window is bounded by the
    number of calendar days it covers, not by the volume of raw rows.
    """
    w = Window.partitionBy(key).orderBy(date)
    return days.select(
        key, date, value, (F.col(value).cast("bigint") - F.lag(value).over(w)).alias(name)
    )


def state_name_variants(cases: DataFrame, tests: DataFrame) -> DataFrame:
    """Raw state spellings that fold to the same name (trimmed, lower case),
    with their row counts in each table. Only names written more than one way
    are listed: such variants never line up in the exact-match joins."""
    spelled = (
        cases.select("state", F.lit(1).alias("_c"), F.lit(0).alias("_t"))
        .unionByName(tests.select("state", F.lit(0).alias("_c"), F.lit(1).alias("_t")))
        .groupBy("state")
        .agg(F.sum("_c").cast("bigint").alias("case_rows"), F.sum("_t").cast("bigint").alias("test_rows"))
        .withColumn("folded", F.lower(F.trim("state")))
    )
    multi = spelled.groupBy("folded").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
    return spelled.join(multi, "folded").select(
        "folded", "state", F.col("_spellings").alias("spellings"), "case_rows", "test_rows"
    )


def repair_states(tests: DataFrame, cases: DataFrame) -> DataFrame:
    """``tests`` with states spelled as in ``cases``.

    Names match if they are equal in lower case and without surrounding spaces. A
    name that ``cases`` has stays, as does one without a match. Of several matching
    spellings the one with the most case rows is taken, then the first in code-point
    order.
    """
    spelled = cases.groupBy(F.col("state").alias("_known")).agg(F.count(F.lit(1)).alias("_n"))
    fold = lambda c: F.lower(F.trim(c))
    best = spelled.groupBy(fold("_known").alias("_fold")).agg(
        F.min(F.struct((-F.col("_n")).alias("n"), "_known")).alias("_best"))
    known = spelled.select("_known")
    matched = (tests.join(known, tests["state"] == known["_known"], "left")
               .join(best, fold(tests["state"]) == best["_fold"], "left"))
    return update_where(matched, F.col("_known").isNull() & F.col("_best").isNotNull(),
                        {"state": F.col("_best._known")}).select(*tests.columns)
