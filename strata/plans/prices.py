"""Price reports over the daily quote table, per symbol.

The scheduled price job (:func:`run_price_reports`) reads quote files with the
declared schema, computes all figures in one aggregation, and writes eight
headed CSV reports. The other functions here are the single reports as jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numbers import format_measures
from strata.operators import partials as parts
from strata.operators import prices as P
from strata.operators.comovement import closest_series
from strata.session import run_concurrently, run_folder, shared_root
from strata.sources.files import read_csv_typed, read_table, write_csv_report

CLOSE_THRESHOLD = 60
HIGH_THRESHOLD = 80


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes", schemas.QUOTES)


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: mean close, largest and smallest volume."""
    return P.price_summary(_quotes(spark, root))


PRICE_SUMMARY_SQL = """
SELECT symbol, avg(close) AS mean_close, max(volume) AS max_vol, min(volume) AS min_vol
FROM quotes GROUP BY symbol
"""


def close_below_count(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: dated rows whose close is below 60."""
    return P.count_below(_quotes(spark, root), "close", CLOSE_THRESHOLD)


CLOSE_BELOW_COUNT_SQL = """
SELECT symbol, count(*) FILTER (WHERE date IS NOT NULL AND close < 60) AS close_cnt
FROM quotes GROUP BY symbol
"""


def high_above_share(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: dated rows whose high is above 80, all rows, and the share."""
    return P.share_above(_quotes(spark, root), "high", HIGH_THRESHOLD)


HIGH_ABOVE_SHARE_SQL = """
SELECT symbol,
       count(*) FILTER (WHERE date IS NOT NULL AND high > 80) AS high_cnt,
       count(*) AS total_cnt,
       100.0 * count(*) FILTER (WHERE date IS NOT NULL AND high > 80) / count(*) AS percentage
FROM quotes GROUP BY symbol
"""


def high_volume_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: Pearson's r of daily high and volume."""
    return P.correlation(_quotes(spark, root), "high", "volume")


HIGH_VOLUME_CORRELATION_SQL = """
SELECT symbol,
       CASE WHEN regr_count(volume, high) >= 2
                 AND regr_sxx(volume, high) > 0 AND regr_syy(volume, high) > 0
            THEN regr_sxy(volume, high) / sqrt(regr_sxx(volume, high) * regr_syy(volume, high))
       END AS relation
FROM quotes GROUP BY symbol
"""


def yearly_max_high(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and calendar year: the highest high, in year order."""
    return P.yearly_max(_quotes(spark, root), "high")


YEARLY_MAX_HIGH_SQL = """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(high) AS max_high
FROM quotes GROUP BY symbol, year(date) ORDER BY symbol, year
"""


def calendar_month_close(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and month number: mean close pooled over all years."""
    return P.calendar_month_mean(_quotes(spark, root), "close")


CALENDAR_MONTH_CLOSE_SQL = """
SELECT symbol, CAST(month(date) AS INTEGER) AS month, avg(close) AS avg_close
FROM quotes GROUP BY symbol, month(date) ORDER BY symbol, month
"""


def year_month_close(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, year and month: mean close, in time order."""
    return P.year_month_mean(_quotes(spark, root), "close")


YEAR_MONTH_CLOSE_SQL = """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(close) AS avg_close
FROM quotes GROUP BY symbol, year(date), month(date) ORDER BY symbol, year, month
"""


def formatted_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """The price summary printed as display text with two decimals."""
    return P.format_summary(P.price_summary(_quotes(spark, root)))


FORMATTED_PRICE_SUMMARY_SQL = """
SELECT symbol, format('{:,.2f}', avg(close)) AS mean_close,
       format('{:,.2f}', max(volume)::DOUBLE) AS max_vol,
       format('{:,.2f}', min(volume)::DOUBLE) AS min_vol
FROM quotes GROUP BY symbol
"""


def peak_high_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: the date of every row tied at the symbol's highest high."""
    return P.peak_rows(_quotes(spark, root), "high")


PEAK_HIGH_DATES_SQL = """
SELECT q.symbol, q.date
FROM quotes q JOIN (SELECT symbol, max(high) AS peak FROM quotes GROUP BY symbol) p
  ON q.symbol = p.symbol AND q.high = p.peak
"""


def industry_month_close(spark: SparkSession, root: str) -> DataFrame:
    """Mean close per industry and year-month, quotes joined to the symbol list."""
    symbols = read_table(spark, root, "symbols", schemas.SYMBOLS)
    return P.industry_month_mean(_quotes(spark, root), symbols)


INDUSTRY_MONTH_CLOSE_SQL = """
SELECT l.industry, CAST(year(q.date) AS INTEGER) AS year, CAST(month(q.date) AS INTEGER) AS month,
       count(*) AS quote_rows, avg(q.close) AS avg_close
FROM quotes q LEFT JOIN (SELECT DISTINCT symbol, industry FROM symbols) l ON q.symbol = l.symbol
WHERE q.date IS NOT NULL
GROUP BY l.industry, year(q.date), month(q.date)
"""


def quote_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol load checks: rows, exact repeats, NULL dates, repeated days,
    missing closes."""
    return P.quote_load_audit(_quotes(spark, root))


QUOTE_LOAD_AUDIT_SQL = """
WITH t AS (SELECT symbol, count(*) AS rows,
                  count(*) FILTER (WHERE date IS NULL) AS null_dates,
                  count(*) FILTER (WHERE close IS NULL) AS null_closes
           FROM quotes GROUP BY symbol),
d AS (SELECT symbol, count(*) AS n FROM (SELECT DISTINCT * FROM quotes) GROUP BY symbol),
r AS (SELECT symbol, count(*) AS n FROM (SELECT symbol, date FROM quotes WHERE date IS NOT NULL
                                         GROUP BY symbol, date HAVING count(*) > 1) GROUP BY symbol)
SELECT t.symbol, t.rows, t.rows - d.n AS repeated_rows, t.null_dates,
       coalesce(r.n, 0) AS repeated_days, t.null_closes
FROM t JOIN d ON t.symbol = d.symbol LEFT JOIN r ON t.symbol = r.symbol
"""


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: approximate quartiles of the daily close."""
    return P.close_quartiles(_quotes(spark, root))


def price_reports(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled price job over the quote table, with its reports written
    to a fresh folder below the shared root."""
    return run_price_reports(spark, f"{root}/quotes.parquet", run_folder(spark, "price_reports"))


PRICE_REPORTS_SQL = """
SELECT symbol, avg(close) AS mean_close, max(volume) AS max_vol, min(volume) AS min_vol,
       count(*) FILTER (WHERE date IS NOT NULL AND close < 60) AS close_cnt,
       count(*) FILTER (WHERE date IS NOT NULL AND high > 80) AS high_cnt,
       count(*) AS total_cnt,
       100.0 * count(*) FILTER (WHERE date IS NOT NULL AND high > 80) / count(*) AS percentage,
       CASE WHEN regr_count(volume, high) >= 2
                 AND regr_sxx(volume, high) > 0 AND regr_syy(volume, high) > 0
            THEN regr_sxy(volume, high) / sqrt(regr_sxx(volume, high) * regr_syy(volume, high))
       END AS relation
FROM quotes GROUP BY symbol
"""

REPORT_NAMES = (
    "peak_high_dates", "price_summary", "close_below_count", "high_above_share",
    "high_volume_correlation", "yearly_max_high", "calendar_month_close", "year_month_close",
)


def run_price_reports(
    spark: SparkSession,
    source: str,
    out: str,
    fmt: str = "parquet",
    close_threshold: float = CLOSE_THRESHOLD,
    high_threshold: float = HIGH_THRESHOLD,
) -> DataFrame:
    """Read quote files, write the eight price reports as headed CSV folders
    below ``out`` (replacing earlier output), and return the per-symbol figures.

    The input is scanned twice: once for a grouping-sets aggregation that yields
    every figure, and once to find the rows at each symbol's peak high. The
    aggregated figures are checkpointed to the shared folder, so the eight
    writes and the returned result reuse them without recomputation and survive
    the loss of an executor.
    """
    if fmt == "csv":
        quotes = read_csv_typed(spark, source, schemas.QUOTES)
    else:
        quotes = spark.read.schema(schemas.QUOTES).format(fmt).load(source)

    figures = P.report_figures(quotes, close_threshold=close_threshold, high_threshold=high_threshold)
    shared_root(spark)
    figures = figures.checkpoint(eager=True)
    per_symbol = figures.where(F.col("level") == "group").select(
        "symbol", "mean_close", "max_vol", "min_vol", "close_cnt", "high_cnt", "total_cnt",
        F.try_divide(F.col("high_cnt") * 100.0, F.col("total_cnt")).alias("percentage"),
        "relation",
    )
    monthly = figures.where(F.col("level") == "month")

    fmt2 = format_measures
    peak_values = figures.where(F.col("level") == "group").select(
        F.col("symbol").alias("_peak_symbol"), F.col("max_high").alias("_peak")
    )
    peak_dates = quotes.join(
        peak_values, (F.col("symbol") == F.col("_peak_symbol")) & (F.col("high") == F.col("_peak"))
    ).select("symbol", "date")

    reports = {
        "peak_high_dates": peak_dates,
        "price_summary": per_symbol.select(
            "symbol", fmt2("mean_close").alias("mean_close"),
            fmt2("max_vol").alias("max_vol"), fmt2("min_vol").alias("min_vol"),
        ),
        "close_below_count": per_symbol.select("symbol", "close_cnt"),
        "high_above_share": per_symbol.select(
            "symbol", "high_cnt", "total_cnt", fmt2("percentage").alias("percentage")
        ),
        "high_volume_correlation": per_symbol.select("symbol", fmt2("relation").alias("relation")),
        "yearly_max_high": monthly.groupBy("symbol", "year").agg(F.max("max_high").alias("max_high"))
        .orderBy("symbol", "year"),
        "calendar_month_close": monthly.groupBy("symbol", "month")
        .agg(fmt2(F.try_divide(F.sum("sum_close"), F.sum("n_close"))).alias("avg_close"))
        .orderBy("symbol", "month"),
        "year_month_close": monthly.select(
            "symbol", "year", "month",
            fmt2(F.try_divide(F.col("sum_close"), F.col("n_close"))).alias("avg_close"),
        ).orderBy("symbol", "year", "month"),
    }
    run_concurrently((lambda n=n: write_csv_report(reports[n], f"{out}/{n}")) for n in REPORT_NAMES)
    return per_symbol


def quote_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: business days inside its quoted stretch that have no quote."""
    return P.business_day_gaps(_quotes(spark, root))


QUOTE_GAP_DAYS_SQL = """
WITH q AS (SELECT DISTINCT symbol, date FROM quotes WHERE date IS NOT NULL),
s AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS quoted_days FROM q GROUP BY symbol),
c AS (SELECT s.symbol, CAST(d AS DATE) AS day FROM s, generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) AS g(d)
      WHERE dayofweek(d) BETWEEN 1 AND 5)
SELECT s.symbol, s.first_date, s.last_date,
       (SELECT count(*) FROM c WHERE c.symbol = s.symbol) AS business_days, s.quoted_days,
       (SELECT count(*) FROM c WHERE c.symbol = s.symbol
          AND (c.symbol, c.day) NOT IN (SELECT (symbol, date) FROM q)) AS missing_days
FROM s
"""


def price_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Daily return and the 50-day and 200-day moving averages of the close per symbol."""
    return P.moving_averages(read_table(spark, root, "quotes", schemas.QUOTES))


def symbols_moving_together(spark: SparkSession, root: str) -> DataFrame:
    """For each symbol the five others whose daily returns follow its own most closely."""
    returns = price_moving_averages(spark, root).where(F.col("return_pct").isNotNull()).select("symbol", "date", "return_pct")
    found = closest_series(returns, "symbol", "date", "return_pct")
    return found.select("symbol", "rank", F.col("other").alias("other_symbol"), "r", "days")


PRICE_MOVING_AVERAGES_SQL = """
WITH d AS (SELECT symbol, date, first(close ORDER BY volume DESC, close DESC) AS close FROM quotes
           WHERE date IS NOT NULL AND isfinite(close) GROUP BY symbol, date)
SELECT symbol, date, close,
       CASE WHEN lag(close) OVER w <> 0 THEN 100 * (close / lag(close) OVER w - 1) END AS return_pct,
       CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma_50,
       CASE WHEN row_number() OVER w >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS ma_200
FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""


def _figures(quotes: DataFrame) -> DataFrame:
    return parts.price_partials(quotes, CLOSE_THRESHOLD, HIGH_THRESHOLD)


def create_report_store(spark: SparkSession, store: str) -> None:
    """An empty folder of partial figures, to be filled by :func:`add_quote_file`."""
    _figures(spark.createDataFrame([], schemas.QUOTES)).write.parquet(f"{store}/file=__HIVE_DEFAULT_PARTITION__")


def _stored_figures(spark: SparkSession, store: str) -> DataFrame:
    schema = _figures(spark.createDataFrame([], schemas.QUOTES)).schema
    return spark.read.schema(schema.add("file", "string")).parquet(store)


def add_quote_file(spark: SparkSession, quotes: DataFrame, name: str, store: str) -> bool:
    """Add a file of quotes to the stored figures, unless a file of this ``name`` was added before.

    The file is read once. Its figures go to a folder of their own, so a load that failed
    is simply run again, and the order in which files arrive doesn't matter.
    """
    if not _stored_figures(spark, store).where(F.col("file") == name).isEmpty():
        return False
    _figures(quotes).write.mode("overwrite").parquet(f"{store}/file={name}")
    return True


def stored_reports(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The price reports over all files added so far, from their stored figures alone."""
    figures = _stored_figures(spark, store)
    close = parts.mean_close().alias("avg_close")
    return {
        "price_reports": parts.combined_summary(figures),
        "yearly_max_high": figures.groupBy("symbol", "year").agg(F.max("max_high").alias("max_high")),
        "calendar_month_close": figures.groupBy("symbol", "month").agg(close),
        "year_month_close": figures.groupBy("symbol", "year", "month").agg(close),
    }
