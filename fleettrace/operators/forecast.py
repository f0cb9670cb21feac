"""Pickups expected per map cell and hour of the coming week.

An hour of the week is expected to bring what the cell saw in the same hour of
past weeks. Few weeks say little about one cell, so that is mixed with a steadier
guess: the cell's overall rate, shaped by the week of the whole fleet. How much
the guess counts, and how far it follows the fleet's week, is chosen by how well
the last week of the history would have been forecast from the weeks before it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_S, WEEK_HOURS = 3600, 168
WEEK_S = HOUR_S * WEEK_HOURS
CELL = ("lat_cell", "lng_cell")
# Hours of observation that the steadier guess is worth, and shares of the fleet's week in it.
GUESS_HOURS = (0.0, 1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)
FLEET_SHARES = (0.0, 0.5, 1.0)
# Pickups that an hour of the fleet's week needs before it may differ much from the others.
STEADY_PICKUPS = 20.0


def pickup_counts(enriched: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pickups per cell and hour: ``lat_cell, lng_cell, hour_ts, pickups``. Lost positions, at 0 and 0, don't count."""
    cells = [F.floor(F.lit(float(cells_per_degree)) * F.col(c)).cast("int").alias(f"{c}_cell") for c in ("lat", "lng")]
    return (enriched.where((F.col("pickup") == 1) & ~((F.col("lat") == 0) & (F.col("lng") == 0)))
            .groupBy(*cells, (F.col("ts") - F.pmod("ts", F.lit(HOUR_S))).alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def _week_slot(hour_ts: Column) -> Column:
    """The hour of the week, 0 to 167."""
    return F.pmod(hour_ts / F.lit(HOUR_S), F.lit(WEEK_HOURS)).cast("int")


def _cell_weeks(counts: DataFrame, start_ts: int, split_ts: int) -> DataFrame:
    """Each cell with history and each hour of the week from ``split_ts``: what the history says, and what came.

    ``own`` is the cell's pickups in that hour of past weeks and ``hours`` how often
    the hour occurred; ``rate`` the cell's mean per hour; ``season`` the fleet's
    pickups in that hour against its mean.
    """
    known = counts.where((F.col("hour_ts") >= start_ts) & (F.col("hour_ts") < split_ts + WEEK_S))
    slots = (known.groupBy(*CELL, _week_slot(F.col("hour_ts")).alias("slot"))
             .agg(F.sum(F.when(F.col("hour_ts") < split_ts, F.col("pickups"))).alias("own"),
                  F.sum(F.when(F.col("hour_ts") >= split_ts, F.col("pickups"))).alias("actual")))
    all_hours = (split_ts - start_ts) // HOUR_S
    # At most 168 entries a cell.
    cells = (slots.groupBy(*CELL).agg(F.sum("own").alias("total"),
                                      F.map_from_entries(F.collect_list(F.struct("slot", F.struct("own", "actual")))).alias("week"))
             .where("total > 0"))
    hours = F.sequence(F.lit(split_ts).cast("bigint"), F.lit(split_ts + WEEK_S - HOUR_S).cast("bigint"), F.lit(HOUR_S).cast("bigint"))
    rows = (cells.select("*", F.explode(hours).alias("hour_ts")).withColumn("slot", _week_slot(F.col("hour_ts")))
            .withColumn("seen", F.try_element_at("week", F.col("slot"))))
    # The same hour of earlier weeks lies a whole number of weeks before this one.
    occurred = F.floor((F.col("hour_ts") - F.lit(start_ts)) / F.lit(WEEK_S))
    fleet = slots.groupBy("slot").agg(F.sum("own").alias("fleet"))
    everything = slots.agg(F.sum("own").alias("fleet_total"))
    shaped = rows.join(F.broadcast(fleet), "slot", "left").join(F.broadcast(everything))  # 168 rows and one
    usual = F.col("fleet_total") * occurred / F.lit(float(all_hours))
    return shaped.select(
        *CELL, "hour_ts", F.coalesce("seen.actual", F.lit(0)).cast("bigint").alias("actual"),
        F.coalesce("seen.own", F.lit(0)).alias("own"), occurred.alias("hours"), (F.col("total") / F.lit(float(all_hours))).alias("rate"),
        ((F.coalesce("fleet", F.lit(0)) + STEADY_PICKUPS) / (usual + STEADY_PICKUPS)).alias("season"))


def _expected(guess_hours: float, fleet_share: float) -> Column:
    """Expected pickups of a row of ``_cell_weeks``."""
    guess = F.col("rate") * (1 - fleet_share + fleet_share * F.col("season"))
    weight = F.col("hours") + F.lit(guess_hours)
    return F.when(weight > 0, (F.col("own") + guess_hours * guess) / weight).otherwise(guess)


def choose_weights(counts: DataFrame, start_ts: int, split_ts: int) -> tuple[float, float]:
    """The ``GUESS_HOURS`` and ``FLEET_SHARES`` that forecast the last week before ``split_ts`` with the least squared error."""
    options = [(g, s) for g in GUESS_HOURS for s in FLEET_SHARES]
    errors = [F.sum(F.pow(_expected(g, s) - F.col("actual"), 2)) for g, s in options]
    found = _cell_weeks(counts.where(F.col("hour_ts") < split_ts), start_ts, split_ts - WEEK_S).agg(F.array(*errors).alias("e")).first().e
    # Without a pickup before that week, all errors are null: take the steadiest guess.
    return min(zip(found, options))[1] if found[0] is not None else options[-1]


def forecast_pickups(counts: DataFrame, start_ts: int, split_ts: int) -> DataFrame:
    """One row per cell with history and hour of the week from ``split_ts``: the ``forecast`` and the ``actual`` pickups.

    The history runs from ``start_ts`` to ``split_ts``, both full hours and more
    than a week apart; nothing later influences the forecast. ``counts`` are ``pickup_counts``.
    """
    weights = choose_weights(counts, start_ts, split_ts)
    return _cell_weeks(counts, start_ts, split_ts).select(*CELL, "hour_ts", _expected(*weights).alias("forecast"), "actual")
