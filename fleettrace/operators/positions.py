"""Latest position per cab, and the JSON payloads the live map reads.

By default the latest position is the one with the greatest event time
``(ts, occ, lat, lng)``, so a late message never moves a cab back in time.
``order="arrival"`` instead takes the message that arrived last (broker time,
then topic, partition, offset), which is how a last-write-wins store behaves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.operators.enrich import collapse_copies, ping_order
from fleettrace.operators.series import running, shift
from fleettrace.schemas import PING_COLUMNS

ORDERS = ("event", "arrival")
EVENT_KEY = ("ts", "occ", "lat", "lng")
ARRIVAL_KEY = ("arrival", "topic", "partition", "offset")
# Columns a stored positions table keeps so that later merges can rank rows.
STORED_COLUMNS = (*PING_COLUMNS, *ARRIVAL_KEY)


def _rank_key(order: str) -> tuple[str, ...]:
    if order not in ORDERS:
        raise ValueError(f"order is one of {ORDERS}")
    return EVENT_KEY if order == "event" else ARRIVAL_KEY + EVENT_KEY


def latest_positions(rows: DataFrame, order: str = "event") -> DataFrame:
    """One row per cab: the greatest row by the chosen order.

    A struct ``max`` compares field by field with nulls lowest, so a stored
    row without a time loses to any message. The aggregate is partial: each
    task reduces its rows to one per cab before the shuffle.
    """
    rank = _rank_key(order)
    value_cols = [c for c in rows.columns if c != "cab_id" and c not in rank]
    best = F.max(F.struct(*[F.col(c) for c in rank], *[F.col(c) for c in value_cols])).alias("__best")
    return rows.groupBy("cab_id").agg(best).select("cab_id", "__best.*").select(*rows.columns)


def stored_form(rows: DataFrame) -> DataFrame:
    """Rows in the stored positions layout; missing arrival columns are null."""
    types = {"arrival": "timestamp_ntz", "topic": "string", "partition": "int", "offset": "bigint"}
    cols = [F.col(c) if c in rows.columns else F.lit(None).cast(types[c]).alias(c) for c in STORED_COLUMNS]
    return rows.select(*cols)


def merge_positions(stored: DataFrame, messages: DataFrame, order: str = "event") -> DataFrame:
    """Upsert decoded messages into stored positions; cabs without messages keep their row.

    Merging is idempotent and order-free: applying the same messages twice, or
    in any split, gives the same table.
    """
    both = stored_form(stored).unionByName(stored_form(messages))
    return latest_positions(both, order)


def available_cabs(positions: DataFrame) -> DataFrame:
    """Cabs whose latest state is free (``occ = 0``)."""
    return positions.where(F.col("occ") == 0)


def position_payloads(positions: DataFrame) -> DataFrame:
    """``cab_id, payload``: the position as JSON ``{"lat": .., "lng": ..}``."""
    return positions.select("cab_id", F.to_json(F.struct("lat", "lng")).alias("payload"))


def position_snapshot(payloads: DataFrame) -> DataFrame:
    """``name, lat, lng`` unpacked from keyed JSON payloads."""
    parsed = F.from_json("payload", "lat double, lng double")
    return payloads.select(F.col("cab_id").alias("name"), parsed.alias("__p")).select(
        "name", "__p.lat", "__p.lng")


def position_history(pings: DataFrame) -> DataFrame:
    """Each cab's trajectory: its distinct pings in event order, without standstill repeats.

    A ping is kept when it is the cab's first or its place or occupancy differs
    from the cab's previous distinct ping; ``seq`` numbers the kept pings of a
    cab from 1. Messages stored twice and repeated pings count once. Both the
    comparison with the previous ping and the numbering run on the bucketed
    series steps, so a busy cab is spread over many tasks.
    """
    lagged = shift(collapse_copies(pings.select(*PING_COLUMNS)), ["cab_id"], ping_order(),
                   ["lat", "lng", "occ"], "previous", "prev_")
    moved = (F.col("prev_occ").isNull() | (F.col("lat") != F.col("prev_lat"))
             | (F.col("lng") != F.col("prev_lng")) | (F.col("occ") != F.col("prev_occ")))
    kept = lagged.where(moved)
    numbered = running(kept, ["cab_id"], ping_order(), F.lit(1), "seq")
    return numbered.select("cab_id", F.col("seq").cast("bigint").alias("seq"), "ts", "lat", "lng", "occ")
