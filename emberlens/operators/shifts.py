"""When burning in a county moved to a lasting new level, apart from the yearly season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHAPE = "county_id long, first_month string, last_month string, fire_count long, level double"


def best_segments(x: np.ndarray, least: int, penalty: float) -> list[int]:
    """Starts of the consecutive segments of ``x`` with the smallest cost.

    The cost is the squared distance of every value to the mean of its segment,
    plus ``penalty`` for each segment after the first.  Each segment has at least
    ``least`` values.  Of equal costs the one with fewer segments wins, then the
    one whose first different start is earlier.
    """
    n = len(x)
    total, squares = (np.append(0, np.cumsum(v)) for v in (x, x * x))

    def spread(a: int, b: int) -> float:
        return squares[b] - squares[a] - (total[b] - total[a]) ** 2 / (b - a)

    # The best way from each start to the end: cost, number of segments and their starts.
    best: dict[int, tuple[float, int, list[int]]] = {}
    slack = 1e-9 * max(1.0, squares[n])
    for a in range(n - least, -1, -1):
        chosen = (spread(a, n), 1, [a])
        for b in range(a + least, n - least + 1):
            cost, count, starts = best[b]
            option = (spread(a, b) + penalty + cost, count + 1, [a, *starts])
            if option[0] < chosen[0] - slack or (option[0] <= chosen[0] + slack and option[1:] < chosen[1:]):
                chosen = option
        best[a] = chosen
    return best[0][2]


def level_shifts(monthly: DataFrame, county_ids: DataFrame, years: tuple[int, int] = (2010, 2019), least: int = 12) -> DataFrame:
    """One row per county and segment of its months, with its fires and its level.

    ``monthly`` has ``county_id``, ``year``, ``month`` and ``n``; absent months had no fires.  Months
    are compared after taking off the county's mean for that calendar month.
    ``level`` is the segment's fires as a multiple of what those means add up to, null where that is 0.
    """
    first, last = years
    months = 12 * (last - first + 1)
    place = ((F.col("year") - first) * 12 + F.col("month") - 1).cast("int")
    inside = monthly.where(F.col("year").between(first, last)).select("county_id", F.struct(place.alias("at"), "n").alias("count"))
    series = county_ids.select("county_id").distinct().join(inside, "county_id", "left").groupBy("county_id").agg(F.collect_list("count").alias("counts"))

    def segments(batches):
        for batch in batches:
            rows = []
            for county, counts in zip(batch["county_id"], batch["counts"]):
                n = np.zeros(months)
                for count in counts:
                    n[count["at"]] += count["n"]
                usual = np.tile(n.reshape(-1, 12).mean(axis=0), months // 12)
                x = n - usual
                starts = best_segments(x, least, 2 * np.log(months) * x.var())
                for a, b in zip(starts, [*starts[1:], months]):
                    expected = usual[a:b].sum()
                    rows.append((county, *(f"{first + i // 12}-{i % 12 + 1:02}" for i in (a, b - 1)), int(n[a:b].sum()),
                                 n[a:b].sum() / expected if expected else None))
            yield pd.DataFrame(rows, columns=["county_id", "first_month", "last_month", "fire_count", "level"])

    return series.mapInPandas(segments, SHAPE)
