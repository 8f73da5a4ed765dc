"""Weeks in which a station's demand changed for good.

A station's demand is its share of the citywide count in the same hours, which
evens out season and weather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.plans.current import CITYWIDE_FEED, station_hours

SHORTEST_RUN = 4  # weeks
PENALTY = 5.0


def weekly_shares(hours: DataFrame) -> DataFrame:
    """``feed_id, week_start, share``: each feed's part of the citywide count in the hours that both have.

    Weeks start on Monday; those without citywide rentals are left out.
    """
    citywide = hours.where(F.col("feed_id") == CITYWIDE_FEED).select("ts", F.col("cnt").alias("citywide"))
    day = F.to_date("ts")
    weeks = station_hours(hours).join(citywide, "ts").groupBy("feed_id", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
        F.sum("cnt").alias("cnt"), F.sum("citywide").alias("citywide")
    )
    return weeks.where("citywide > 0").select("feed_id", "week_start", (F.col("cnt") / F.col("citywide")).alias("share"))


def best_cuts(values: np.ndarray, shortest: int = SHORTEST_RUN, penalty: float = PENALTY) -> list[int]:
    """Where to cut ``values`` into runs of at least ``shortest`` at the least cost.

    The cost is the squared distance of the values from their run's mean, plus
    ``penalty`` times the variance of single steps times ln(n) per cut.  Of equal
    costs, fewest cuts win, then the earliest.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    x = values - values.mean()
    per_cut = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    rounding = 1e-12 * float(np.sum(values * values))
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -per_cut  # the last run ends without a cut
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + per_cut + cost[ends]
        equal = ends[total <= total.min() + rounding]
        best = equal[np.argmin(cuts[equal] + (equal < n))]
        cost[start], cuts[start], following[start] = total[best - start - shortest], cuts[best] + (best < n), best
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def demand_shifts(hours: DataFrame) -> DataFrame:
    """``feed_id, week_start, share_before, share_after`` per lasting change of a feed's weekly share.

    The search for the best cuts runs in Python on one row per feed with its weeks,
    whose number is bounded by the time span.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feed, weeks, shares in zip(batch["feed_id"], batch["weeks"], batch["shares"], strict=True):
                values = np.asarray(shares, float)
                edges = [0, *best_cuts(values), len(values)]
                means = [values[a:b].mean() for a, b in zip(edges, edges[1:], strict=False)]
                rows += [(feed, weeks[at], before, after) for at, before, after in zip(edges[1:-1], means, means[1:], strict=False)]
            yield pd.DataFrame(rows, columns=["feed_id", "week_start", "share_before", "share_after"])

    weeks = F.array_sort(F.collect_list(F.struct("week_start", "share")))
    feeds = weekly_shares(hours).groupBy("feed_id").agg(weeks.alias("w"))
    return feeds.select("feed_id", F.col("w.week_start").alias("weeks"), F.col("w.share").alias("shares")).mapInPandas(
        find, "feed_id bigint, week_start date, share_before double, share_after double"
    )
