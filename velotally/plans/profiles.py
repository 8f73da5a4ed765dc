"""Stations grouped by when in the day they are used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 48  # hours of working days, then of weekend days

#: Centres are sums of decimals, so that they do not depend on the order of the rows.
EXACT = "decimal(19,18)"


def day_profiles(stations: DataFrame) -> DataFrame:
    """``feed_id, profile``: the share of each hour of day in a feed's rentals, on working and on weekend days.

    Rows whose weekend flag is neither 0 nor 1 are left out.  The profile is null
    for a feed without rentals.
    """
    slot = (F.col("is_weekend") * 24 + F.hour("ts")).cast("int")
    sums = stations.where("is_weekend in (0, 1)").groupBy("feed_id", slot.alias("slot")).agg(F.sum("cnt").alias("cnt"))
    feeds = sums.groupBy("feed_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "cnt"))).alias("by_slot"), F.sum("cnt").alias("total"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.coalesce(F.col("by_slot")[i], F.lit(0)) / F.col("total"))
    return feeds.select("feed_id", F.when(F.col("total") != 0, shares).alias("profile"))


def _distance(profile: Column, centre: list[float]) -> Column:
    squares = F.zip_with(profile, F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(distances: list[Column]) -> Column:
    """The number of the smallest distance, the first of equal ones."""
    smallest = F.least(*distances)
    return reduce(lambda rest, i: F.when(distances[i] == smallest, i).otherwise(rest), reversed(range(len(distances))), F.lit(None).cast("int"))


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> list[float]:
    """The profile farthest from its nearest centre; that of the smallest feed_id among equal ones."""
    away = F.array_min(F.array(F.lit(float("inf")), *[_distance(F.col("profile"), c) for c in centres]))
    return profiles.agg(F.max_by("profile", F.struct(away, -F.col("feed_id")))).first()[0]


def _means(labelled: DataFrame, groups: int, misplaced: Column) -> tuple[list[list[float] | None], int]:
    """The mean profile per ``group_no``, None for an empty group, and how many feeds are ``misplaced``."""
    sums = [F.sum(F.col("profile")[i].cast(EXACT)).alias(f"s{i}") for i in range(SLOTS)]
    found = {r.group_no: r for r in labelled.groupBy("group_no").agg(F.count("*").alias("n"), F.count_if(misplaced).alias("bad"), *sums).collect()}
    means = [[float(found[g][f"s{i}"] / found[g].n) for i in range(SLOTS)] if g in found else None for g in range(groups)]
    return means, sum(r.bad for r in found.values())


def group_profiles(profiles: DataFrame, groups: int = 4, tolerance: float = 0.01) -> DataFrame:
    """``profiles`` with ``group_no``: every feed is in the group whose mean profile is nearest.

    Its own group's mean may be farther than the nearest by ``tolerance``.  With
    fewer different profiles than groups, each one is a group.  Feeds without a
    profile have no group.  Each step is one aggregation that brings the groups'
    means to Spark's driver, ``groups`` rows however many feeds there are.  The
    first centres lie far apart and depend on the profiles alone, as do the sums.
    Read the profiles from a stored table: every step reads them again.
    """
    known = profiles.where("profile is not null")
    different = [r.profile for r in known.select("profile").distinct().limit(groups + 1).collect()]
    profile = F.col("profile")
    if len(different) <= groups:
        numbers = [F.when(profile == F.array(*map(F.lit, p)), i) for i, p in enumerate(sorted(different))]
        return profiles.withColumn("group_no", F.coalesce(F.lit(None).cast("int"), *numbers))
    centres: list[list[float]] = []
    while len(centres) < groups:
        centres.append(_farthest(known, centres))
    group_no = _nearest([_distance(profile, c) for c in centres])
    means, _ = _means(known.withColumn("group_no", group_no), groups, F.lit(False))
    while True:
        for empty in [g for g in range(groups) if means[g] is None]:
            means[empty] = _farthest(known, [m for m in means if m is not None])
        distances = [_distance(profile, m) for m in means]
        own = F.element_at(F.array(*distances), F.col("group_no") + 1)
        labelled = known.withColumn("group_no", group_no)
        used, misplaced = _means(labelled, groups, own > (1 + tolerance / 2) * F.least(*distances))
        if not misplaced and None not in used:
            return profiles.withColumn("group_no", F.when(profile.isNotNull(), group_no))
        group_no = _nearest(distances)
        means, _ = _means(known.withColumn("group_no", group_no), groups, F.lit(False))
