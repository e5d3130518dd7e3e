"""Summary reports over daily price bars.

Every report is grouped by ``by`` (the symbol by default), so one job serves
any number of instruments. Aggregates are partial-then-final, so a symbol
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import format_measures

BY = ("symbol",)


def _dated(date: str) -> Column:
    return F.col(date).isNotNull()


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson's r over rows where both values are non-NULL.

    NULL (never an error) with fewer than two such rows or zero variance in
    either column.
    """
    flat = (F.regr_sxx(y, x) == 0) | (F.regr_syy(y, x) == 0)
    return F.when(~flat, F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))


def price_summary(df: DataFrame, by: Sequence[str] = BY, close: str = "close", volume: str = "volume") -> DataFrame:
    """``mean_close`` (mean of non-NULL close) and ``max_vol``/``min_vol``."""
    return df.groupBy(*by).agg(
        F.avg(close).alias("mean_close"),
        F.max(volume).alias("max_vol"),
        F.min(volume).alias("min_vol"),
    )


def count_below(df: DataFrame, value: str = "close", threshold: float = 60, by: Sequence[str] = BY,
                date: str = "date", name: str = "close_cnt") -> DataFrame:
    """Rows with a non-NULL date and ``value`` strictly below ``threshold``."""
    return df.groupBy(*by).agg(
        F.count_if(_dated(date) & (F.col(value) < threshold)).alias(name)
    )


def share_above(df: DataFrame, value: str = "high", threshold: float = 80, by: Sequence[str] = BY,
                date: str = "date") -> DataFrame:
    """``high_cnt`` (non-NULL date, value strictly above), ``total_cnt`` (all
    rows) and ``percentage`` = 100 * high_cnt / total_cnt."""
    return (
        df.groupBy(*by)
        .agg(
            F.count_if(_dated(date) & (F.col(value) > threshold)).alias("high_cnt"),
            F.count(F.lit(1)).alias("total_cnt"),
        )
        .withColumn("percentage", F.try_divide(F.col("high_cnt") * 100.0, F.col("total_cnt")))
    )


def correlation(df: DataFrame, x: str = "high", y: str = "volume", by: Sequence[str] = BY) -> DataFrame:
    """``relation``: Pearson's r of ``x`` and ``y`` per group."""
    return df.groupBy(*by).agg(pearson(F.col(x), F.col(y).cast("double")).alias("relation"))


def yearly_max(df: DataFrame, value: str = "high", by: Sequence[str] = BY, date: str = "date") -> DataFrame:
    """Largest ``value`` per group and calendar year, in year order."""
    return (
        df.groupBy(*by, F.year(date).alias("year"))
        .agg(F.max(value).alias(f"max_{value}"))
        .orderBy(*by, "year")
    )


def calendar_month_mean(df: DataFrame, value: str = "close", by: Sequence[str] = BY, date: str = "date") -> DataFrame:
    """Mean ``value`` per group and month number, pooling all years."""
    return (
        df.groupBy(*by, F.month(date).alias("month"))
        .agg(F.avg(value).alias(f"avg_{value}"))
        .orderBy(*by, "month")
    )


def year_month_mean(df: DataFrame, value: str = "close", by: Sequence[str] = BY, date: str = "date") -> DataFrame:
    """Mean ``value`` per group, calendar year and month, in time order."""
    return (
        df.groupBy(*by, F.year(date).alias("year"), F.month(date).alias("month"))
        .agg(F.avg(value).alias(f"avg_{value}"))
        .orderBy(*by, "year", "month")
    )


def peak_rows(df: DataFrame, value: str = "high", by: Sequence[str] = BY, date: str = "date") -> DataFrame:
    """The ``date`` of every row tied at its group's largest ``value``.

    The group maxima are a partial aggregate; rows are then matched on the
    group key *and* the value, so the join spreads a large group over many
    tasks instead of sending it to one.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    peaks = df.groupBy(*by).agg(F.max(value).alias("_peak")).toDF(*keys, "_peak")
    cond = [F.col(k) == F.col(p) for k, p in zip(by, keys)] + [F.col(value) == F.col("_peak")]
    return df.join(peaks, cond, "inner").select(*by, date)


def format_summary(summary: DataFrame, cols: Sequence[str] = ("mean_close", "max_vol", "min_vol"),
                   digits: int = 2) -> DataFrame:
    """Print the measures of a summary as display text (``1,234.50``)."""
    return summary.withColumns({c: format_measures(c, digits) for c in cols})


def industry_month_mean(quotes: DataFrame, symbols: DataFrame, value: str = "close",
                        date: str = "date") -> DataFrame:
    """Quote rows and mean ``value`` per industry, calendar year and month.

    Quotes are first reduced to one row per symbol and month, so the join to
    the symbol list moves partial sums, not daily rows. A symbol listed under
    several industries counts once under each; an unlisted symbol or a NULL
    industry counts under industry NULL.
    """
    monthly = (
        quotes.where(_dated(date))
        .groupBy("symbol", F.year(date).alias("year"), F.month(date).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(value).alias("_sum"),
            F.count(value).alias("_n"),
        )
    )
    listings = symbols.select("symbol", "industry").distinct()
    return (
        monthly.join(listings, "symbol", "left")
        .groupBy("industry", "year", "month")
        .agg(
            F.sum("_rows").alias("quote_rows"),
            F.try_divide(F.sum("_sum"), F.sum("_n")).alias(f"avg_{value}"),
        )
    )


def quote_load_audit(df: DataFrame, by: Sequence[str] = BY, date: str = "date", close: str = "close") -> DataFrame:
    """Per group: rows, exact repeated rows, NULL dates, repeated days and
    NULL closes.

    Identical rows are counted in a first aggregate over all columns; days and
    groups are then counted from those much smaller partial results.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    days = copies.groupBy(*by, date).agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.sum(F.when(F.col(close).isNull(), F.col("_copies")).otherwise(0)).alias("_null_closes"),
    )
    return days.groupBy(*by).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_repeats").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col(date).isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_dates"),
        F.count_if(F.col(date).isNotNull() & (F.col("_rows") > 1)).alias("repeated_days"),
        F.sum("_null_closes").alias("null_closes"),
    )


def close_quartiles(df: DataFrame, value: str = "close", by: Sequence[str] = BY,
                    accuracy: int = 10000) -> DataFrame:
    """``n`` non-NULL, non-NaN values and approximate quartiles per group.

    ``percentile_approx`` returns values of the data whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    v = F.when(~F.isnan(value), F.col(value))
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(*by)
        .agg(F.count(v).alias("n"), q.alias("_q"))
        .select(*by, "n", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
    )


def report_figures(df: DataFrame, by: Sequence[str] = BY, date: str = "date", close_threshold: float = 60,
                   high_threshold: float = 80) -> DataFrame:
    """All figures of the price reports in one scan and one shuffle.

    Grouping sets produce, from a single aggregation, one row per group
    (``level`` = 'group': summary, counts, share and correlation) and one per
    group, year and month (``level`` = 'month': maximum high, close sum and
    count). The eight reports are all derived from this small result.
    """
    d = F.col(date)
    keyed = df.select(
        *by, d, F.year(d).alias("year"), F.month(d).alias("month"),
        "close", "high", "volume",
    )
    agg = keyed.groupingSets(
        [list(by), [*by, "year", "month"]], *by, "year", "month"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.sum("close").alias("sum_close"),
        F.count("close").alias("n_close"),
        F.max("volume").alias("max_vol"),
        F.min("volume").alias("min_vol"),
        F.max("high").alias("max_high"),
        F.count_if(d.isNotNull() & (F.col("close") < close_threshold)).alias("close_cnt"),
        F.count_if(d.isNotNull() & (F.col("high") > high_threshold)).alias("high_cnt"),
        F.count(F.lit(1)).alias("total_cnt"),
        pearson(F.col("high"), F.col("volume").cast("double")).alias("relation"),
        F.avg("close").alias("mean_close"),
    )
    return agg.withColumn("level", F.when(F.col("_gid") == 0, "month").otherwise("group")).drop("_gid")


def business_day_gaps(df: DataFrame, by: Sequence[str] = BY, date: str = "date") -> DataFrame:
    """Per group: first and last quoted date, business days (Monday to Friday)
    in that stretch, distinct quoted dates, and business days without a quote.

    The calendar of each group is generated from its first and last date, so
    its size is bounded by the span of days, not by the number of rows.
    """
    dated = df.where(F.col(date).isNotNull())
    quoted = dated.select(*by, F.col(date).alias("_day")).distinct()
    spans = quoted.groupBy(*by).agg(
        F.min("_day").alias("first_date"), F.max("_day").alias("last_date"),
        F.count(F.lit(1)).alias("quoted_days"),
    )
    calendar = spans.select(*by, F.explode(F.sequence("first_date", "last_date")).alias("_day")).where(
        ~F.dayofweek("_day").isin(1, 7)
    )
    missing = calendar.join(quoted, [*by, "_day"], "left_anti").groupBy(*by).agg(
        F.count(F.lit(1)).alias("missing_days")
    )
    business = calendar.groupBy(*by).agg(F.count(F.lit(1)).alias("business_days"))
    return (
        spans.join(business, list(by), "left").join(missing, list(by), "left")
        .select(*by, "first_date", "last_date",
                F.coalesce("business_days", F.lit(0)).cast("bigint").alias("business_days"),
                "quoted_days",
                F.coalesce("missing_days", F.lit(0)).cast("bigint").alias("missing_days"))
    )


def moving_averages(df: DataFrame, days: Sequence[int] = (50, 200)) -> DataFrame:
    """Per symbol and date: close, daily return in percent, and moving averages.

    Rows without a date or a finite close are left out. Of several rows of a day the one
    with the largest volume counts, then the one with the largest close. An average is
    NULL while there are fewer days than it covers. One row per trading day is left per
    symbol, which bounds its window.
    """
    finite = F.col("close").isNotNull() & ~F.isnan("close") & (F.abs("close") < float("inf"))
    daily = df.where(_dated("date") & finite).groupBy("symbol", "date").agg(
        F.max(F.struct("volume", "close")).getField("close").alias("close"))
    order = Window.partitionBy("symbol").orderBy("date")
    latest = lambda n: order.rowsBetween(1 - n, Window.currentRow)
    before = F.lag("close").over(order)
    means = [F.when(F.count("close").over(latest(n)) == n, F.avg("close").over(latest(n))).alias(f"ma_{n}") for n in days]
    return daily.select("symbol", "date", "close", (F.try_divide(F.col("close"), before) * 100 - 100).alias("return_pct"),
                        *means)
