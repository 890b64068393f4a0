"""Lasting changes in the level of monthly series."""

from __future__ import annotations

import math
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtrends.functions.materialize import materialize
from rxtrends.operators.products import chemical_code

if TYPE_CHECKING:
    import numpy as np
    import pyarrow as pa

# Successive months that a level must last.
SHORTEST_RUN = 3


def without_season(values: np.ndarray, seasons: np.ndarray) -> np.ndarray:
    """``values`` less the mean of their season, plus the overall mean."""
    import numpy as np

    _, season = np.unique(seasons, return_inverse=True)
    means = np.bincount(season, values) / np.bincount(season)
    return values - means[season] + values.mean()


def level_runs(values: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where the runs of the cheapest division of a series begin, the first at 0.

    A division costs the squared distances of all values from the mean of their
    run, and a price for each shift: three times the logarithm of the length
    times half the mean squared step from one value to the next, which is the
    variance of a series without shifts. Of equally cheap divisions the one with
    the fewest shifts counts.
    """
    import numpy as np

    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    price = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    # Differences that rounding can make do not count.
    least = max(1e-9 * squares[n], n * (1e-12 * np.abs(values).max()) ** 2)
    best = {0: (-price, -1, [])}
    for end in range(shortest, n + 1):
        options = []
        for start, (cost, shifts, runs) in best.items():
            if end - start >= shortest:
                spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                options.append((cost + price + spread, shifts + 1, [*runs, start]))
        cheapest = min(cost for cost, _, _ in options)
        best[end] = min((o for o in options if o[0] <= cheapest + least), key=lambda o: o[1:2] + o[0:1])
    return best[n][2]


def chemical_level_shifts(kept: DataFrame) -> DataFrame:
    """Months in which a chemical's share of all items moved to a new level, with the levels around it.

    ``kept`` are scanned lines. Lines are summed per chemical and month first, so
    each task divides series of one value a month. A chemical has share 0 in
    months without its lines; months without any items are left out.
    """
    sums = kept.groupBy(chemical_code().alias("chemical_code"), "month").agg(F.coalesce(F.sum("items"), F.lit(0)).alias("items"))
    sums = materialize(sums)
    # One row per month of the range.
    totals = {r["month"]: r["total"] for r in sums.groupBy("month").agg(F.sum("items").alias("total")).collect() if r["total"]}
    months = sorted(totals)

    def shifts(rows: pa.Table) -> pa.Table:
        import numpy as np
        import pyarrow as pa

        items = dict(zip(rows["month"].to_pylist(), rows["items"].to_pylist()))
        share = np.array([items.get(m, 0) / totals[m] for m in months])
        found = []
        if months:
            level = without_season(share, np.array([m.month for m in months]))
            starts = [*level_runs(level), len(months)]
            means = [float(level[a:b].mean()) for a, b in zip(starts, starts[1:])]
            found = list(zip([months[i] for i in starts[1:-1]], means, means[1:]))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table(
            {
                "chemical_code": pa.array([rows["chemical_code"][0].as_py()] * len(found), pa.string()),
                "month": pa.array(columns[0], pa.date32()),
                "level_before": pa.array(columns[1], pa.float64()),
                "level_after": pa.array(columns[2], pa.float64()),
            }
        )

    schema = "chemical_code string, month date, level_before double, level_after double"
    return sums.groupBy("chemical_code").applyInArrow(shifts, schema)
