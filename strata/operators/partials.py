"""Price figures that merge: computed once per file, combined for any set of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_partials(quotes: DataFrame, close_threshold: float, high_threshold: float) -> DataFrame:
    """One row per symbol, year and month with all that the price reports need of it."""
    dated, volume = F.col("date").isNotNull(), F.col("volume").cast("double")
    both = F.col("high").isNotNull() & volume.isNotNull()
    return quotes.groupBy("symbol", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("close").alias("sum_close"), F.count("close").alias("n_close"),
        F.max("volume").alias("max_vol"), F.min("volume").alias("min_vol"), F.max("high").alias("max_high"),
        F.count_if(dated & (F.col("close") < close_threshold)).alias("close_cnt"),
        F.count_if(dated & (F.col("high") > high_threshold)).alias("high_cnt"),
        F.regr_count(volume, "high").alias("pairs"), F.regr_avgx(volume, "high").alias("x"), F.regr_avgy(volume, "high").alias("y"),
        F.regr_sxx(volume, "high").alias("sxx"), F.regr_syy(volume, "high").alias("syy"), F.regr_sxy(volume, "high").alias("sxy"),
        F.min(F.when(both, F.col("high"))).alias("low_x"), F.max(F.when(both, F.col("high"))).alias("high_x"),
        F.min(F.when(both, volume)).alias("low_y"), F.max(F.when(both, volume)).alias("high_y"))


def mean_close() -> Column:
    """Mean close over several partial rows."""
    return F.try_divide(F.sum("sum_close"), F.sum("n_close"))


def combined_summary(partials: DataFrame) -> DataFrame:
    """The price report of each symbol from its partial rows.

    Pearson's r comes from the sums of squares within each part and those between the
    parts' means, which stays exact for large volumes. A flat series is known by its
    smallest and largest value.
    """
    symbol = Window.partitionBy("symbol")
    mean = lambda c: F.try_divide(F.sum(F.col(c) * F.col("pairs")).over(symbol), F.sum("pairs").over(symbol))
    off = partials.withColumns({"dx": F.col("x") - mean("x"), "dy": F.col("y") - mean("y")})
    total = lambda within, a, b: F.sum(F.col(within) + F.col("pairs") * F.col(a) * F.col(b))
    varies = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    relation = F.when(varies, F.try_divide(total("sxy", "dx", "dy"), F.sqrt(total("sxx", "dx", "dx") * total("syy", "dy", "dy"))))
    return off.groupBy("symbol").agg(
        mean_close().alias("mean_close"), F.max("max_vol").alias("max_vol"), F.min("min_vol").alias("min_vol"),
        F.sum("close_cnt").alias("close_cnt"), F.sum("high_cnt").alias("high_cnt"), F.sum("n").alias("total_cnt"),
        (F.sum("high_cnt") * 100.0 / F.sum("n")).alias("percentage"), relation.alias("relation"))
