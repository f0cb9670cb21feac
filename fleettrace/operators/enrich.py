"""Step enrichment: what changed since the cab's previous ping.

Ping order within a cab is ``ts, occ, lat, lng`` ascending, so pings in the
same second are ordered deterministically. A cab's first ping has no step:
distance 0 and no pickup or dropoff, even when it starts occupied.

Identical pings (copies) are collapsed before any per-cab window: each
distinct ping is kept once with its number of ``copies``. Pings are dealt by cab
and hour first, so one shuffle serves the count and the windows after it. The
copies of a ping are counted as they stream in: however many there are, they are
one row in memory and never land whole in one sort. The first copy
carries the step from the previous distinct ping; the others follow an
identical ping, so their step is 0 with no pickup or dropoff. Aggregations
weight by ``copies`` (see ``weight``); ``expand_copies`` restores one row per
ping where every ping must be listed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrace.functions import EARTH_RADIUS_KM, calendar_columns, haversine_km
from fleettrace.operators.series import BUCKET, DEFAULT_BUCKET_SECONDS, in_series, shift, with_time_bucket
from fleettrace.schemas import ENRICHED_COLUMNS, FACT_COLUMNS, PING_COLUMNS

PING_ORDER = ("ts", "occ", "lat", "lng")
COPIES = "copies"
# Most copies of one row that a task makes at a time.
EXPAND_CHUNK = 1 << 16
HELPERS = (BUCKET, "prev_ts", "prev_occ")


def ping_order() -> list[Column]:
    return [F.col(c).asc() for c in PING_ORDER]


def weight(df: DataFrame) -> Column:
    """How many pings a row stands for: its ``copies``, or 1 on one-row-per-ping frames."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def collapse_copies(pings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, also: Sequence[Column] = ()) -> DataFrame:
    """Distinct pings with their number of ``copies`` and the ``ts_bucket`` column; ``also`` holds further aggregates over the copies."""
    bucketed = pings if BUCKET in pings.columns else with_time_bucket(pings, "ts", bucket_seconds)
    # Stating here what every series leaves out keeps the shuffle the same for all that read it.
    dealt = in_series(bucketed, ["cab_id"]).repartition("cab_id", BUCKET)
    return dealt.groupBy(*PING_COLUMNS, BUCKET).agg(F.count(F.lit(1)).alias(COPIES), *also)


def with_previous(pings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct pings plus ``prev_lat, prev_lng, prev_occ, prev_ts`` of the previous distinct ping."""
    distinct = pings if COPIES in pings.columns else collapse_copies(pings, bucket_seconds)
    return shift(distinct, ["cab_id"], ping_order(), ["lat", "lng", "occ", "ts"], "previous", "prev_")


def enrich_pings(pings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 radius_km: float = EARTH_RADIUS_KM, keep_helpers: bool = False,
                 compact: bool = False) -> DataFrame:
    """Add ``distance_km, pickup, dropoff`` from each cab's previous ping.

    distance_km is the great-circle distance from the previous ping; pickup is
    1 when occupancy rose, dropoff 1 when it fell. A first ping gets 0, 0, 0,
    and so does every repeat of an identical ping.

    ``compact=True`` returns one row per distinct ping with ``copies`` (the
    steps belong to its first copy); otherwise one row per ping.
    ``keep_helpers`` keeps ``ts_bucket``, ``prev_ts`` and ``prev_occ`` for later steps,
    and with ``compact`` whatever else distinct ``pings`` came with.
    """
    distinct = pings if COPIES in pings.columns else collapse_copies(pings, bucket_seconds)
    lagged = with_previous(distinct, bucket_seconds)
    others = [c for c in distinct.columns if c not in (*PING_COLUMNS, COPIES, BUCKET)] if compact and keep_helpers else []
    has_prev = F.col("prev_ts").isNotNull()
    step = haversine_km(F.col("prev_lat"), F.col("prev_lng"), F.col("lat"), F.col("lng"), radius_km)
    enriched = lagged.select(
        *PING_COLUMNS,
        F.when(has_prev, step).otherwise(F.lit(0.0)).alias("distance_km"),
        F.when(has_prev & (F.col("occ") > F.col("prev_occ")), 1).otherwise(0).alias("pickup"),
        F.when(has_prev & (F.col("occ") < F.col("prev_occ")), 1).otherwise(0).alias("dropoff"),
        COPIES, *HELPERS, *others,
    )
    if not compact:
        enriched = expand_copies(enriched, distinct)
    if keep_helpers:
        return enriched
    return enriched.select(*ENRICHED_COLUMNS, *([COPIES] if compact else []))


def _made_by_all(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, made by all tasks: chunks of ``EXPAND_CHUNK`` copies are dealt before the rows are made."""
    names, copies = [c for c in rows.columns if c != COPIES], F.col(COPIES).cast("bigint")
    last = F.expr(f"(CAST({COPIES} AS BIGINT) - 1) div {EXPAND_CHUNK}")
    # A stated number of partitions, as adaptive execution would join chunks again: they are small before they are expanded.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = rows.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("__chunk")).repartition(tasks, "__chunk")
    size = F.least(F.lit(EXPAND_CHUNK).cast("bigint"), copies - F.col("__chunk") * EXPAND_CHUNK)
    return chunks.select(*names, _numbered(size)).select(*names)


def _numbered(copies: Column) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("__copy")


def expand_rows(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, without that column.

    Large groups are cut into chunks of ``EXPAND_CHUNK`` copies, and the chunks
    are dealt to all tasks before the rows are made. So no task makes the whole
    group, however many copies there are; other rows stay where they are.
    """
    names, copies = [c for c in rows.columns if c != COPIES], F.col(COPIES).cast("bigint")
    few = rows.where(copies <= EXPAND_CHUNK).select(*names, _numbered(copies)).select(*names)
    return few.unionByName(_made_by_all(rows.where(copies > EXPAND_CHUNK)))


def expand_copies(compact: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """One row per ping from distinct enriched pings with ``copies``.

    The first copy keeps its step. Each of the others follows an identical ping,
    so its step is 0 and its previous ping is itself. The first ``EXPAND_CHUNK``
    copies are made in place. Larger groups are rare; the rest of them is made by
    all tasks from the ``distinct`` pings, for which no step has to be worked out.
    """
    columns, copies = [c for c in compact.columns if c != COPIES], F.col(COPIES).cast("bigint")
    still = {"distance_km": F.lit(0.0), "pickup": F.lit(0), "dropoff": F.lit(0), "prev_ts": F.col("ts"), "prev_occ": F.col("occ")}
    here = compact.select(*columns, _numbered(F.least(copies, F.lit(EXPAND_CHUNK)))).select(
        *[F.when(F.col("__copy") == 1, F.col(c)).otherwise(still[c]).alias(c) if c in still else F.col(c) for c in columns])
    rest = (compact if distinct is None else distinct).where(copies > EXPAND_CHUNK).withColumn(COPIES, copies - EXPAND_CHUNK)
    return here.unionByName(_made_by_all(rest.select(*[still.get(c, F.col(c)).alias(c) for c in columns], COPIES)))


def with_calendar(enriched: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``year, month, day, hour, dow`` of ``ts`` as wall-clock time in ``tz``.

    The result does not depend on the session time zone.
    """
    return enriched.withColumns(calendar_columns(F.col("ts"), tz))


def facts_of(enriched: DataFrame, tz: str = "UTC") -> DataFrame:
    """The facts table: enriched pings with calendar columns, in table column order."""
    extra = [c for c in enriched.columns if c not in FACT_COLUMNS]
    return with_calendar(enriched, tz).select(*FACT_COLUMNS, *extra)
