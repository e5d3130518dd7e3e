"""Which series move together: correlation of all pairs by blocks of a matrix product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series in one block; a task multiplies two blocks.
BLOCK = 500


def closest_series(rows: DataFrame, name: str, at: str, value: str, best: int = 5, least_days: int = 60,
                   block: int = BLOCK) -> DataFrame:
    """For each series its ``best`` others by Pearson's r over common days: ``name, rank, other, r, days``.

    ``rows`` holds one non-NULL ``value`` per series and day. Pairs with fewer than ``least_days`` common
    days, or with a series that does not vary on them, don't count. For ranking, r is rounded to
    9 decimals; ties go to the name that comes first.

    Series are dealt into blocks, and each pair of blocks is one task. It returns the best of
    its pairs, so pairs are never rows, and no task holds more than two blocks.
    """
    series = rows.select(name).distinct()
    blocks = max(1, -(-series.count() // block))
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    own = F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")
    dealt = rows.select(F.col(name).alias("name"), F.date_diff(F.col(at), F.lit("1970-01-01").cast("date")).alias("day"),
                        F.col(value).cast("double").alias("value"), own.alias("own"), F.explode(numbers).alias("other")).select(
        "name", "day", "value", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    schema = "name string, other string, r double, days long"

    def correlations(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pearson's r of each series of ``one`` with each of ``two``, and the days that both have.

        Each side is a matrix of values (0 where there is none) and one of 0 and 1 that tells
        which exist. r is -inf where one of the two series does not vary on the common days.
        """
        (x, in_x), (y, in_y) = one, two
        days = in_x @ in_y.T
        n = np.maximum(days, 1)
        sum_x, sum_y = x @ in_y.T, in_x @ y.T
        squares_x, squares_y = (x * x) @ in_y.T, in_x @ (y * y).T
        spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        # Equal values leave a rest of rounding errors only.
        varies = (spread_x > 1e-12 * squares_x) & (spread_y > 1e-12 * squares_y)
        r = (x @ y.T - sum_x * sum_y / n) / np.sqrt(np.where(varies, spread_x * spread_y, 1))
        return np.where(varies, r, -np.inf), days.astype(np.int64)

    def compare(cell: pa.Table) -> pa.Table:
        coded = cell.column("name").combine_chunks().dictionary_encode()
        names = np.array(coded.dictionary.to_pylist(), dtype=object)
        order = np.argsort(names)
        place = np.argsort(order)[coded.indices.to_numpy()]
        days, day = np.unique(cell.column("day").to_numpy(), return_inverse=True)
        values, there = np.zeros((len(names), len(days))), np.zeros((len(names), len(days)))
        values[place, day], there[place, day] = cell.column("value").to_numpy(), 1
        values -= there * (values.sum(axis=1) / there.sum(axis=1))[:, None]
        side = np.zeros(len(names), np.int64)
        side[place] = cell.column("own").to_numpy()
        first, second = (np.flatnonzero(side == side_no) for side_no in (side.min(), side.max()))
        alone = cell.column("low")[0].as_py() == cell.column("high")[0].as_py()
        found = []
        if alone or side.min() < side.max():
            r, common = correlations((values[first], there[first]), (values[second], there[second]))
            if alone:
                r = np.where(np.tri(len(r), dtype=bool), r.T, r)  # the same from either side
                np.fill_diagonal(r, -np.inf)
            r = np.where(common >= least_days, r, -np.inf)
            for rows_, columns, values_, common_ in ((first, second, r, common), (second, first, r.T, common.T))[:1 if alone else 2]:
                top = np.argsort(-np.round(values_, 9), axis=1, kind="stable")[:, :best]
                for i, picks in enumerate(top):
                    found += [(names[order[rows_[i]]], names[order[columns[j]]], values_[i, j], common_[i, j])
                              for j in picks if values_[i, j] > -np.inf]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64(), pa.int64()))],
                        names=["name", "other", "r", "days"])

    closest = dealt.groupBy("low", "high").applyInArrow(compare, schema)
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc(F.round("r", 9)), "other"))
    return closest.withColumn("rank", rank).where(F.col("rank") <= best).select(F.col("name").alias(name), "rank", "other", "r", "days")
