"""The batch chain: trace archive to facts, segments, rollups and serving tables.

Each step reads what the previous step wrote and writes its own tables as
new versions in a ``TableStore``, so a run stopped at any step can simply be
started again: every table's newest finished version is replaced by an equal
one, and the serving upserts are idempotent.

Steps, in order: ``prepare_trace_data``, ``build_master_table``,
``build_segments_table``, ``build_idle_tables``, ``build_trip_duration_table``,
``build_rollup_tables``, ``publish_profile_serving``, ``publish_idle_serving``,
``build_weekday_stats``. ``run_batch_jobs`` runs them all.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.operators.enrich import COPIES, PING_ORDER, enrich_pings, expand_rows, facts_of
from fleettrace.operators.idle import longest_idle, max_idle_per_day
from fleettrace.operators.ordering import with_position
from fleettrace.operators.parse import parse_pings, quarantine_trace_lines
from fleettrace.operators.reports import DEFAULT_FLEET_SIZE, weekday_report
from fleettrace.operators.rollups import (ROLLUP_ORDERS, daily_activity, hourly_activity, hourly_sums, monthly_activity,
                                          weekday_hour_profile, weekday_stats)
from fleettrace.operators.segments import segments
from fleettrace.operators.series import BUCKET, with_time_bucket
from fleettrace.operators.trips import avg_trip_duration
from fleettrace.schemas import FACT_COLUMNS, SEGMENT_COLUMNS
from fleettrace.sources import serving
from fleettrace.sources.tables import TableStore
from fleettrace.sources.text_tables import read_enriched_csv, register_enriched_table, write_enriched_csv, write_ordered_text

FACTS_PARTITIONS = ("year", "month", "day")


@dataclass
class BatchConfig:
    """Settings of one run of the chain."""
    tz: str = "UTC"
    strict: bool = False
    year: int = 2008
    month: int = 5
    fleet_size: int = DEFAULT_FLEET_SIZE
    register: bool = True


def profile_row_key() -> F.Column:
    """``<year>_<month>_<dow>-<hour>`` without zero padding."""
    return F.format_string("%d_%d_%s-%d", "year", "month", "dow", "hour")


def prepare_trace_data(store: TableStore, lines: DataFrame, config: BatchConfig = BatchConfig()) -> str:
    """Parse and enrich the archive; write the time-sorted enriched CSV.

    Unparsable lines are written to the ``quarantine_lines`` table, or, in
    strict mode, fail the run.
    """
    if not config.strict:
        store.write("quarantine_lines", quarantine_trace_lines(lines))
    pings = parse_pings(lines, on_error="fail" if config.strict else "drop")
    return write_enriched_csv(store, enrich_pings(pings))


def build_master_table(store: TableStore, config: BatchConfig = BatchConfig()) -> DataFrame:
    """Declare the enriched CSV as a table and write the facts, partitioned by date."""
    spark = store.spark
    csv_path = store.latest("enriched_csv")
    enriched = (register_enriched_table(spark, store.catalog_name("enriched"), csv_path) if config.register
                else read_enriched_csv(spark, csv_path))
    # Equal rows are kept once with their number, so that a ping with a huge number of copies fits a bucket.
    # They are counted where their bucket is written, and get their calendar there: the pings move once, as narrow rows.
    dealt = store.deal(with_time_bucket(enriched), ["cab_id", BUCKET])
    distinct = dealt.groupBy(*dealt.columns).agg(F.count("*").alias(COPIES))
    store.write_bucketed("facts", facts_of(distinct, config.tz), ["cab_id", BUCKET], list(PING_ORDER), FACTS_PARTITIONS)
    return read_facts(store)


def stored_facts(store: TableStore) -> DataFrame:
    """The distinct facts with their ``copies``, in buckets by cab and hour: steps along a cab's history need no shuffle."""
    return store.read_bucketed("facts").select(*FACT_COLUMNS, BUCKET, COPIES)


def read_facts(store: TableStore) -> DataFrame:
    """The facts, one row per ping."""
    return expand_rows(store.read_bucketed("facts").select(*FACT_COLUMNS, COPIES))


def build_segments_table(store: TableStore, config: BatchConfig = BatchConfig()) -> DataFrame:
    store.write("segments", segments(stored_facts(store), config.tz))
    return store.read("segments").select(*SEGMENT_COLUMNS)


def build_idle_tables(store: TableStore) -> DataFrame:
    segs = store.read("segments")
    store.write("max_idle", max_idle_per_day(segs))
    store.write("longest_idle", longest_idle(segs, store.read("max_idle")))
    return store.read("longest_idle")


def build_trip_duration_table(store: TableStore) -> DataFrame:
    store.write("trip_duration", avg_trip_duration(store.read("segments")))
    return store.read("trip_duration")


def build_rollup_tables(store: TableStore, facts: DataFrame | None = None) -> DataFrame:
    """Write the hourly, daily, weekday-by-hour and monthly tables; return the hourly one.

    The facts (by default the stored ones) are read once, for sums per hour
    that all four tables are made from.
    """
    store.write("hourly_sums", hourly_sums(stored_facts(store) if facts is None else facts))
    sums = store.read("hourly_sums")
    store.write("hourly", hourly_activity(sums))
    store.write("daily", daily_activity(sums))
    store.write("monthly", monthly_activity(sums))
    store.write("profile", weekday_hour_profile(store.read("hourly")))
    return store.read("hourly")


def export_rollup_tables(store: TableStore) -> DataFrame:
    """Write the stored hourly, daily and monthly tables as text in their published row order.

    Returns the rows of all three with their ``rollup`` and 1-based ``position``.
    """
    exported = []
    for rollup in ("hourly", "daily", "monthly"):
        table = store.read(rollup)
        placed = with_position(table, [F.col(c).asc() for c in ROLLUP_ORDERS[rollup]])
        write_ordered_text(store, placed.select(*table.columns), f"{rollup}_text")
        exported.append(placed.withColumn("rollup", F.lit(rollup)))
    hourly, daily, monthly = exported
    return hourly.unionByName(daily, allowMissingColumns=True).unionByName(monthly, allowMissingColumns=True).select(
        "rollup", "position", *store.read("hourly").columns)


def publish_profile_serving(store: TableStore, served_profile: DataFrame | None = None) -> DataFrame:
    """Upsert the profile into the served profile table, keyed by row key."""
    new_rows = store.read("profile").select(
        profile_row_key().alias("row_key"), F.col("hour").cast("string").alias("hour"),
        "occupancy", "pickups", "dropoffs", "distance_km")
    return serving.publish(store, "served_profile", new_rows, ["row_key"], served_profile)


def publish_idle_serving(store: TableStore, served_idle: DataFrame | None = None) -> DataFrame:
    """Upsert the longest idle spells into the served idle table, keyed by segment id."""
    return serving.publish(store, "served_idle", store.read("longest_idle"), ["segment_id"], served_idle)


def build_weekday_stats(store: TableStore) -> DataFrame:
    """Rebuild the weekday stats table: 24 hour cells and totals per month and weekday."""
    store.write("weekday_stats", weekday_stats(store.read("profile")))
    return store.read("weekday_stats")


def run_batch_jobs(store: TableStore, lines: DataFrame, served_profile: DataFrame | None = None,
                   served_idle: DataFrame | None = None, config: BatchConfig = BatchConfig()) -> DataFrame:
    """Run the whole chain and return the weekday report of ``config``'s month."""
    prepare_trace_data(store, lines, config)
    build_master_table(store, config)
    build_segments_table(store, config)
    build_idle_tables(store)
    build_trip_duration_table(store)
    build_rollup_tables(store)
    publish_profile_serving(store, served_profile)
    publish_idle_serving(store, served_idle)
    stats = build_weekday_stats(store)
    totals = stats.select("year", "month", "dow", "total_pickups", "total_dropoffs",
                          "avg_occupancy", "avg_distance_km")
    return weekday_report(totals, config.year, config.month, config.fleet_size)
