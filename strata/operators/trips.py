"""Reports and checks over trip records.

"Trips" are distinct rows of the raw table; the raw table repeats some rows
exactly, and those copies count once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.labels import PAYMENT_TYPE_LABELS, decode_labels


def _zero_signed(c: str):
    """-0.0 and 0.0 as one value (NaN and NULL pass through)."""
    return F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c))


def revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per payment-type label."""
    return (
        trips.withColumn("payment_type_name", decode_labels("payment_type", PAYMENT_TYPE_LABELS))
        .groupBy("payment_type_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total_amount"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )


def trips_by_hour_weekday(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips and mean total amount by pickup weekday (1 = Sunday) and hour."""
    return trips.groupBy(
        F.dayofweek(pickup).alias("pick_weekday"), F.hour(pickup).alias("pick_hour")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount"))


def top_pickup_locations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact pickup coordinate pairs with the most trips.

    Counting is a partial aggregate; the top ``k`` are taken per partition and
    merged (no global sort of all locations).
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    counts = (
        trips.where(lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat))
        .groupBy(_zero_signed("pickup_longitude").alias("pickup_longitude"),
                 _zero_signed("pickup_latitude").alias("pickup_latitude"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = [F.desc("trips"), F.asc("pickup_longitude"), F.asc("pickup_latitude")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "pickup_longitude", "pickup_latitude", "trips",
    )


def approx_distinct_locations(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup pairs (no NULL coordinate) and exact rows.

    HyperLogLog++ with relative standard deviation ``rsd``; -0.0 is folded
    into 0.0 and NaN hashes as one value.
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    pair = F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(_zero_signed("pickup_longitude"), _zero_signed("pickup_latitude")))
    return trips.agg(
        F.approx_count_distinct(pair, rsd).alias("approx_locations"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rows and approximate median, 90th and 99th percentile fare per payment
    code (NULL is its own group); NULL and NaN fares are ignored."""
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    q = F.percentile_approx(fare, [0.5, 0.9, 0.99], accuracy)
    return (
        trips.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("payment_type", "trips", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs (double columns), distinct non-NULL
    values (NaN one value, -0.0 equal to 0.0), and the table's repeated rows.

    NULL and NaN counts come from one aggregation. Each column's distinct
    count is its own branch (a one-column scan, partial distinct, count); the
    branches form one union, so Spark runs them side by side and no row is
    copied once per column.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in df.columns],
        *[(F.count_if(F.isnan(c)) if c in doubles else F.lit(0).cast("bigint")).alias(f"{c}__nan")
          for c in df.columns],
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    figures = counts.unionByName(distinct_rows, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in counts.columns + ["_distinct_rows"]]
    )
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__nan`" for c in df.columns)
    per_column = figures.selectExpr(
        f"stack({len(df.columns)}, {stack}) AS (column_name, null_count, nan_count)", "_rows", "_distinct_rows"
    )
    branches = []
    for c in df.columns:
        value = _zero_signed(c) if c in doubles else F.col(c)
        branches.append(
            df.select(value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
            .agg(F.count(F.lit(1)).alias("distinct_count"))
            .select(F.lit(c).alias("column_name"), "distinct_count")
        )
    distinct_counts = reduce(DataFrame.unionByName, branches)
    return per_column.join(distinct_counts, "column_name").select(
        "column_name",
        F.col("_rows").alias("row_count"),
        "null_count", "nan_count", "distinct_count",
        (F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
    )


def daily_revenue(fact: DataFrame, datetime_dim: DataFrame, distance_dim: DataFrame) -> DataFrame:
    """Trips, revenue, tips and mean distance (NaN ignored) per pickup date,
    from the fact table and its datetime and distance dimensions."""
    dt = datetime_dim.select("datetime_id", F.to_date("tpep_pickup_datetime").alias("pickup_date"))
    dist = distance_dim.select("trip_distance_id", "trip_distance")
    joined = fact.join(dt, "datetime_id").join(dist, "trip_distance_id", "left")
    distance = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    return joined.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.avg(distance).alias("avg_distance"),
    )


def anomalies() -> list:
    """Data problems a trip record can carry, as (name, condition) pairs."""
    return [
        ("negative_fare", F.col("fare_amount") < 0),
        ("dropoff_before_pickup", F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")),
        ("missing_dropoff_time", F.col("tpep_dropoff_datetime").isNull()),
        ("zero_distance", F.col("trip_distance") == 0.0),
        ("nan_distance", F.isnan("trip_distance")),
        ("zero_pickup_coordinates", (F.col("pickup_longitude") == 0.0) & (F.col("pickup_latitude") == 0.0)),
        ("zero_dropoff_coordinates", (F.col("dropoff_longitude") == 0.0) & (F.col("dropoff_latitude") == 0.0)),
        ("unknown_rate_code", ~F.col("RatecodeID").between(1, 6)),
        ("unknown_payment_type", ~F.col("payment_type").between(1, 6)),
        ("zero_passengers", F.col("passenger_count") == 0),
        ("total_mismatch", F.abs(F.col("total_amount") - (
            F.col("fare_amount") + F.col("extra") + F.col("mta_tax") + F.col("tip_amount")
            + F.col("tolls_amount") + F.col("improvement_surcharge"))) > 0.01),
    ]


def anomaly_counts(trips: DataFrame) -> DataFrame:
    """Per data problem: trips showing it and their percentage of all trips.

    All counts come from one aggregation over the trips; a NULL code or value
    does not count as a problem of that kind.
    """
    checks = anomalies()
    counts = trips.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks],
    )
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) AS (anomaly, trips)", "_all").select(
        "anomaly", "trips", F.try_divide(F.col("trips") * 100.0, F.col("_all")).alias("percentage")
    )


def rebuild_trips(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Trips rebuilt from a fact table and its dimensions (natural keys back in
    place of ids), in the column order of the raw trip table."""
    from strata.schemas import TRIPS

    out = fact
    for name, id_col in (
        ("datetime_dim", "datetime_id"), ("passenger_count_dim", "passenger_count_id"),
        ("trip_distance_dim", "trip_distance_id"), ("pickup_location_dim", "pickup_location_id"),
        ("dropoff_location_dim", "dropoff_location_id"), ("rate_code_dim", "rate_code_id"),
        ("payment_type_dim", "payment_type_id"),
    ):
        keys = [c for c in dims[name].columns if c in TRIPS.fieldNames()]
        out = out.join(dims[name].select(id_col, *keys), id_col, "left")
    return out.select(*TRIPS.fieldNames())


def round_trip_counts(trips: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Distinct trips, rebuilt rows, rows in both, and rows found on one side
    only (compared as multisets, NULL equal to NULL, NaN equal to NaN).

    Repeated rows of ``trips`` count once; the comparison groups them anyway, so
    they need not be removed before."""
    sides = trips.select("*", F.lit(1).alias("_trip"), F.lit(0).alias("_fact")).unionByName(
        rebuilt.select("*", F.lit(0).alias("_trip"), F.lit(1).alias("_fact")))
    rows = sides.groupBy(*trips.columns).agg(F.max("_trip").alias("t"), F.sum("_fact").alias("f"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    merged = rows.agg(
        total(F.col("t")).alias("distinct_trips"), total(F.col("f")).alias("fact_rows"),
        total(F.greatest(F.col("f") - F.col("t"), F.lit(0))).alias("only_in_fact"),
        total(F.greatest(F.col("t") - F.col("f"), F.lit(0))).alias("only_in_trips"),
    )
    return merged.select(
        "distinct_trips", "fact_rows", (F.col("fact_rows") - F.col("only_in_fact")).alias("matched"),
        "only_in_fact", "only_in_trips",
    )


def pickup_spots(trips: DataFrame, spot: int = 100) -> DataFrame:
    """``x, y, n``: trips per square of ``spot`` millionths of a degree; trips without a real location are left out."""
    place = lambda c: F.floor(F.round(F.col(c) * 1_000_000).cast("bigint") / spot)
    real = [F.abs(c) < float("inf") for c in ("pickup_longitude", "pickup_latitude")]
    return trips.where(real[0] & real[1]).groupBy(place("pickup_longitude").alias("x"), place("pickup_latitude").alias("y")).agg(
        F.count(F.lit(1)).alias("n"))


def match_voids(trips: DataFrame, same: tuple[str, ...] = ("VendorID", "pickup_longitude", "pickup_latitude"),
                amount: str = "fare_amount", at: str = "tpep_pickup_datetime") -> DataFrame:
    """One row per void (negative ``amount``): ``same``, ``amount``, ``voided_at``, ``cancelled_pickup``.

    A void cancels the latest trip not after it that agrees in ``same`` (NULL equals NULL), has the
    opposite amount and is not cancelled yet. So trips and voids match like opening and
    closing brackets. The number of trips still open tells at which level a trip or void is,
    and at each level they take turns: a void cancels the trip before it there.

    Only groups that hold a void are sorted, with their times alone.
    """
    is_void = F.col(amount) < 0
    keyed = trips.where(F.col(amount).isNotNull() & ~F.isnan(amount)).select(
        *same, F.abs(amount).alias("_amount"), F.col(at).alias("_at"), is_void.alias("_void"))
    group = [*same, "_amount"]
    voided = keyed.where("_void").select(*[F.col(c).alias(f"_v{i}") for i, c in enumerate(group)]).distinct()
    events = keyed.join(voided, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_v{i}")) for i, c in enumerate(group)]), "left_semi")
    in_time = Window.partitionBy(*group).orderBy("_at", "_void", "_row")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The row number only fixes one order among equal times for all steps below.
    counted = events.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_sum", F.sum(F.when(F.col("_void"), -1).otherwise(1)).over(so_far))
    lost = counted.withColumn("_lost", F.greatest(F.lit(0), -F.min("_sum").over(so_far)))
    open_trips = F.col("_sum") + F.col("_lost")
    levels = lost.withColumn("_alone", F.col("_void") & (F.col("_lost") > F.coalesce(F.lag("_lost").over(in_time), F.lit(0)))).withColumn(
        "_level", F.when(F.col("_alone"), F.lit(0)).otherwise(open_trips + F.col("_void").cast("int")))
    before = F.lag("_at").over(Window.partitionBy(*group, "_level").orderBy("_at", "_void", "_row"))
    return levels.withColumn("_cancelled", F.when(~F.col("_alone"), before)).where("_void").select(
        *same, (-F.col("_amount")).alias(amount), F.col("_at").alias("voided_at"), F.col("_cancelled").alias("cancelled_pickup"))


#: Size of the stored quantile sketches; ranks are off by about a tenth of a percent.
SKETCH_SIZE = 4096


def daily_fare_sketches(trips: DataFrame) -> DataFrame:
    """``pickup_date, trips, sketch``: one mergeable summary of the fares of each pickup day (NaN left out)."""
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    return trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(fare).alias("trips"), F.kll_sketch_agg_double(fare, SKETCH_SIZE).alias("sketch"))


def fares_over_ranges(sketches: DataFrame, ranges: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """``ranges`` (``first_day, last_day``) with ``trips`` and the fare at each of the ``quantiles``.

    Only stored summaries are read. A merged summary is as exact as a single one, so a
    range of many days has the same error as one day.
    """
    days = ranges.select("*", F.explode(F.sequence("first_day", "last_day")).alias("pickup_date"))
    merged = days.join(sketches.where("trips > 0"), "pickup_date", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    at = lambda q: F.when(F.col("trips") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select("first_day", "last_day", "trips", *[at(q).alias(name) for name, q in quantiles.items()])
