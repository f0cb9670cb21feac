"""One function per published query.

Each takes a Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Queries that must
write tables write them below a fresh run folder in the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrace.functions import WEEKDAYS
from fleettrace.operators import feed as feed_ops
from fleettrace.operators import (forecast, hotspots, idle, merging, nearby, open_data, positions, reports,
                                  rollups, shifts, stands, tiles)
from fleettrace.operators.enrich import PING_ORDER, enrich_pings, facts_of, with_calendar
from fleettrace.operators.ordering import with_position
from fleettrace.operators.parse import parse_pings as parse_lines
from fleettrace.operators.parse import quarantine_trace_lines as bad_lines
from fleettrace.operators.segments import segments as segments_of
from fleettrace.operators.segments import transition_durations as durations_of
from fleettrace.operators.series import BUCKET
from fleettrace.plans import batch
from fleettrace.schemas import ENRICHED_COLUMNS, PING_COLUMNS, SEGMENT_COLUMNS
from fleettrace.session import new_run_dir
from fleettrace.sources import serving
from fleettrace.sources.feed import export_feed_files, read_feed_stream, read_feed_table
from fleettrace.sources.tables import TableStore
from fleettrace.sources.text_tables import read_enriched_csv, register_segments_text, write_segments_text
from fleettrace.sources.text_tables import register_enriched_table as register_enriched
from fleettrace.sources.text_tables import write_text_feed
from fleettrace.sources.traces import read_trace_lines as trace_lines_of
from fleettrace.sources.traces import read_trace_table
from fleettrace.streaming import landing
from fleettrace.streaming import positions as position_stream
from fleettrace.streaming import rollups as rollup_stream
from fleettrace.streaming import trips as trip_stream

# The month the reports describe, and the fleet size per-cab figures divide by.
REPORT_YEAR = 2008
REPORT_MONTH = 5
REPORT_FLEET_SIZE = reports.DEFAULT_FLEET_SIZE
PACIFIC = "America/Los_Angeles"
# Files that the feed is exported to where a stream has to be stopped between batches.
RESUMED_FILES = 4
# Pings of the clean archive lie in May and June 2008 (UTC).
CLEAN_FROM, CLEAN_TO = 1209600000, 1214870400
# Pickups from 2008-05-10 on forecast the week from 2008-06-03 (UTC).
HISTORY_FROM, FORECAST_FROM = 1210377600, 1212451200


# ---- inputs -------------------------------------------------------------------------

def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trace_table(spark, _path(tables_dir, "trace_lines"))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, _path(tables_dir, "feed_messages"))


def _pings(spark: SparkSession, tables_dir: str, keep_text: bool = False) -> DataFrame:
    return parse_lines(_lines(spark, tables_dir), keep_text=keep_text)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct enriched pings with ``copies`` and the helper columns kept for later steps."""
    return enrich_pings(_pings(spark, tables_dir), keep_helpers=True, compact=True)


def _every_enriched_ping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched pings, one row per ping."""
    return enrich_pings(_pings(spark, tables_dir))


def _facts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Facts as distinct pings with ``copies``; the rollups weight by them."""
    return facts_of(_enriched(spark, tables_dir), tz)


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments_of(_enriched(spark, tables_dir))


def _hourly(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return rollups.hourly_activity(_facts(spark, tables_dir, tz))


def _profile(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return rollups.weekday_hour_profile(_hourly(spark, tables_dir, tz))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


# ---- trace archive ------------------------------------------------------------------

def read_trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trace-file line with its cab id; the archive index is skipped."""
    return trace_lines_of(_lines(spark, tables_dir))


def parse_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pings of every line that parses."""
    return _pings(spark, tables_dir)


def quarantine_trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, written to a quarantine table beside the run's output."""
    store = _store(spark, "quarantine_trace_lines")
    store.write("quarantine_lines", bad_lines(_lines(spark, tables_dir)))
    return store.read("quarantine_lines")


def latest_trace_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cab's last ping in the archive."""
    return positions.latest_positions(_pings(spark, tables_dir).select(*PING_COLUMNS))


def _feed_order() -> list:
    return [F.col(c).asc() for c in ("ts", "cab_id", "occ", "lat", "lng")]


def order_pings_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pings with their 1-based place in the fleet's time order."""
    numbered = with_position(_pings(spark, tables_dir), _feed_order())
    return numbered.select("position", *PING_COLUMNS)


def build_ordered_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay feed: ``cab,lat,lng,occ,ts`` lines in time order, written as text."""
    pings = _pings(spark, tables_dir, keep_text=True)
    numbered = with_position(pings, _feed_order()).select(
        "position", "cab_id", "ts", F.concat_ws(",", "cab_id", "fields_text").alias("line"))
    store = _store(spark, "build_ordered_feed")
    write_text_feed(store, numbered.select("line"))
    return numbered


def export_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed topic records, one per ping, for bulk loading the position topic."""
    return feed_ops.to_messages(_pings(spark, tables_dir, keep_text=True))


# ---- enrichment and facts -----------------------------------------------------------

def prepare_trace_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched pings written as a time-sorted headerless CSV, read back."""
    store = _store(spark, "prepare_trace_data")
    path = batch.prepare_trace_data(store, _lines(spark, tables_dir))
    return read_enriched_csv(spark, path)


def register_enriched_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched CSV declared as a typed external table."""
    store = _store(spark, "register_enriched_table")
    path = batch.prepare_trace_data(store, _lines(spark, tables_dir))
    return register_enriched(spark, store.catalog_name("enriched"), path)


def build_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts table, written partitioned by date from the enriched CSV."""
    store = _store(spark, "build_master_table")
    batch.prepare_trace_data(store, _lines(spark, tables_dir))
    return batch.build_master_table(store)


def calendar_facts_pacific(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched pings with calendar columns in the fleet's local zone."""
    return facts_of(_every_enriched_ping(spark, tables_dir), PACIFIC).select(
        *ENRICHED_COLUMNS, "year", "month", "day", "hour", "dow")


def forecast_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups expected per map cell and hour of the week after the history, beside those that came."""
    store = _store(spark, "forecast_pickups")
    store.write("pickup_counts", forecast.pickup_counts(_enriched(spark, tables_dir)))
    return forecast.forecast_pickups(store.read("pickup_counts"), HISTORY_FROM, FORECAST_FROM)


def merge_feed_into_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping of the archive and the feed once, with the sources that hold it.

    The merged archive is written as trace lines with its index; what cannot be merged is set aside.
    """
    store = _store(spark, "merge_feed_into_archive")
    lines, messages = _lines(spark, tables_dir), _feed(spark, tables_dir)
    store.write("merged", merging.merge_feed(lines, messages))
    store.write("trace_lines", merging.archive_lines(store.read("merged")))
    store.write("quarantine_lines", bad_lines(lines))
    store.write("quarantine_messages", merging.unmergeable_messages(messages))
    return store.read("merged").select(*PING_COLUMNS, "in_archive", "in_feed")


def free_cabs_near_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup, the free cabs within 1 km seen in the last 10 minutes, and the nearest one's distance."""
    return nearby.free_cabs_near_pickups(_enriched(spark, tables_dir))


# ---- segments -----------------------------------------------------------------------

def transition_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occupancy change with the seconds to the cab's next one."""
    return durations_of(_enriched(spark, tables_dir))


def build_segments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and idle spells, stored as a typed table."""
    store = _store(spark, "build_segments_table")
    store.write("segments", _segments(spark, tables_dir))
    return store.read("segments").select(*SEGMENT_COLUMNS)


def segments_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments stored as space-delimited text and read back through the declared table."""
    store = _store(spark, "segments_text_roundtrip")
    path = write_segments_text(store, _segments(spark, tables_dir))
    return register_segments_text(spark, store.catalog_name("segments_text"), path)


def max_idle_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest idle spell per cab and start date."""
    return idle.max_idle_per_day(_segments(spark, tables_dir))


def longest_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments matching a daily idle maximum (the published shift-break rule)."""
    return idle.longest_idle(_segments(spark, tables_dir))


def longest_idle_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest idle spells per cab and calendar date."""
    return idle.longest_idle_strict(_segments(spark, tables_dir))


def build_idle_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the max-idle and longest-idle tables; return the longest-idle one."""
    store = _store(spark, "build_idle_tables")
    store.write("segments", _segments(spark, tables_dir))
    return batch.build_idle_tables(store)


def cab_shift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cab and date: first and last ping, hours on duty, trips, idle spells and the shift break."""
    return shifts.cab_shift_summary(_enriched(spark, tables_dir))


def build_trip_duration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trip duration table."""
    store = _store(spark, "build_trip_duration_table")
    store.write("segments", _segments(spark, tables_dir))
    return batch.build_trip_duration_table(store)


# ---- rollups ------------------------------------------------------------------------

def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet activity per date and hour."""
    return _hourly(spark, tables_dir)


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet activity per date, from pings."""
    return rollups.daily_activity(_facts(spark, tables_dir))


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet activity per month, from pings."""
    return rollups.monthly_activity(_facts(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typical week per month: weekday by hour."""
    return _profile(spark, tables_dir)


def weekday_hour_profile_pacific(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typical week in the fleet's local time."""
    return _profile(spark, tables_dir, PACIFIC)


def pivot_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile with one row per month and weekday and one cell per hour."""
    return rollups.pivot_hours(_profile(spark, tables_dir))


def weekday_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and weekday, totals over the hours present."""
    return rollups.weekday_totals(_profile(spark, tables_dir))


def ordered_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile numbered in its published table order."""
    return rollups.ordered_profile(_profile(spark, tables_dir))


def build_rollup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly, daily, profile and monthly tables; return the hourly one."""
    store = _store(spark, "build_rollup_tables")
    return batch.build_rollup_tables(store, _facts(spark, tables_dir))


def export_rollup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly, daily and monthly tables with each row's place in the text files they are exported to."""
    store = _store(spark, "export_rollup_tables")
    batch.build_rollup_tables(store, _facts(spark, tables_dir))
    return batch.export_rollup_tables(store)


def build_weekday_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the weekday stats serving table."""
    store = _store(spark, "build_weekday_stats")
    store.write("profile", _profile(spark, tables_dir))
    return batch.build_weekday_stats(store)


def cab_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cab and date: pings, occupancy, pickups, dropoffs, km."""
    return rollups.cab_daily_activity(_facts(spark, tables_dir))


def _ping_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings with UTC calendar columns: enough for counts that need no steps."""
    return with_calendar(_pings(spark, tables_dir))


def hourly_active_cabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cabs and pings per date and hour."""
    return rollups.hourly_active_cabs(_ping_calendar(spark, tables_dir))


def approx_hourly_active_cabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct cabs per date and hour."""
    return rollups.approx_hourly_active_cabs(_ping_calendar(spark, tables_dir))


def pickup_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per month, hour of day and 0.01-degree map cell."""
    return hotspots.pickup_hotspots(_facts(spark, tables_dir))


def dropoff_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropoffs per month, hour of day and 0.01-degree map cell."""
    return hotspots.dropoff_hotspots(_facts(spark, tables_dir))


def trip_od_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month and start hour by 0.01-degree origin and destination cell."""
    return hotspots.trip_od_flows(_enriched(spark, tables_dir))


def idle_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle spells per month and the 0.01-degree map cell they start in."""
    return hotspots.idle_hotspots(_segments(spark, tables_dir))


def cab_time_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cab and date, the share of observed time spent occupied."""
    return rollups.cab_time_utilisation(_facts(spark, tables_dir))


# ---- reports ------------------------------------------------------------------------

def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.weekday_totals(_profile(spark, tables_dir))


def weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cab weekday figures of May 2008 for a 500-cab fleet."""
    return reports.weekday_report(_totals(spark, tables_dir), REPORT_YEAR, REPORT_MONTH, REPORT_FLEET_SIZE)


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cab weekday-by-hour figures of May 2008 for a 500-cab fleet."""
    return reports.hourly_report(_profile(spark, tables_dir), REPORT_YEAR, REPORT_MONTH, REPORT_FLEET_SIZE)


def serve_weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday report as one document of aligned series."""
    return reports.weekday_document(weekday_report(spark, tables_dir))


def serve_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report as one document per weekday."""
    return reports.hourly_documents(hourly_report(spark, tables_dir))


# ---- serving tables -----------------------------------------------------------------

def publish_profile_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert this run's profile into the served profile table."""
    store = _store(spark, "publish_profile_serving")
    store.write("profile", _profile(spark, tables_dir))
    served = spark.read.parquet(_path(tables_dir, "served_profile"))
    return batch.publish_profile_serving(store, served)


def publish_idle_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert this run's longest idle spells into the served idle table."""
    store = _store(spark, "publish_idle_serving")
    store.write("longest_idle", idle.longest_idle(_segments(spark, tables_dir)))
    served = spark.read.parquet(_path(tables_dir, "served_idle"))
    return batch.publish_idle_serving(store, served)


def profile_keys(year: int, month: int) -> list[str]:
    """The 168 weekday-hour row keys of one month."""
    return [f"{year}_{month}_{d}-{h}" for d in WEEKDAYS for h in range(24)]


def read_serving_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served profile rows of the weekday-hour keys of May 2008."""
    return serving.lookup(spark, _path(tables_dir, "served_profile"), "row_key",
                          profile_keys(REPORT_YEAR, REPORT_MONTH))


def run_batch_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch chain; returns the weekday report."""
    store = _store(spark, "run_batch_jobs")
    return batch.run_batch_jobs(
        store, _lines(spark, tables_dir),
        spark.read.parquet(_path(tables_dir, "served_profile")),
        spark.read.parquet(_path(tables_dir, "served_idle")),
        batch.BatchConfig(year=REPORT_YEAR, month=REPORT_MONTH, fleet_size=REPORT_FLEET_SIZE))


# ---- position feed ------------------------------------------------------------------

def decode_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pings of the messages that decode."""
    return feed_ops.decode_messages(_feed(spark, tables_dir))


def quarantine_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not decode, written to a side table."""
    store = _store(spark, "quarantine_feed_messages")
    store.write("quarantine", feed_ops.quarantine_messages(_feed(spark, tables_dir)))
    return store.read("quarantine")


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest position per cab from the feed read as a batch, by event time."""
    decoded = feed_ops.decode_messages(_feed(spark, tables_dir)).select(*PING_COLUMNS)
    return positions.latest_positions(decoded)


def position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cab's trajectory from the feed, deduplicated, in event order."""
    return positions.position_history(feed_ops.decode_messages(_feed(spark, tables_dir)))


def position_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions as keyed JSON payloads."""
    return positions.position_payloads(spark.read.parquet(_path(tables_dir, "served_positions")))


def position_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON payloads unpacked into typed rows, as the live map reads them."""
    return positions.position_snapshot(position_payloads(spark, tables_dir))


# ---- streams ------------------------------------------------------------------------

def _position_stream(spark: SparkSession, tables_dir: str, label: str, order: str,
                     derived: dict[str, position_stream.Derived] | None = None) -> TableStore:
    run = new_run_dir(spark, label)
    store = TableStore(spark, f"{run}/tables")
    stored = spark.read.parquet(_path(tables_dir, "served_positions"))
    messages = read_feed_stream(spark, _path(tables_dir, "feed_messages"))
    position_stream.run_until_caught_up(spark, messages, store, f"{run}/checkpoint", stored, order, derived)
    return store


def stream_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions kept current from the feed stream, by event time."""
    return position_stream.read_positions(_position_stream(spark, tables_dir, "stream_latest_positions", "event"))


def resume_position_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position stream stopped amid the feed and restarted from its checkpoint.

    The feed is exported as files by arrival, which the stream takes one at a
    time, so that there is a batch to stop after.
    """
    run = new_run_dir(spark, "resume_position_stream")
    store = TableStore(spark, f"{run}/tables")
    stored = spark.read.parquet(_path(tables_dir, "served_positions"))
    export_feed_files(_feed(spark, tables_dir), f"{run}/feed", RESUMED_FILES)
    query = position_stream.start_position_stream(
        read_feed_stream(spark, f"{run}/feed", 1), store, f"{run}/checkpoint", stored, trigger={"availableNow": True})
    while query.isActive and not query.recentProgress:
        query.awaitTermination(0.1)
    query.stop()
    return position_stream.run_until_caught_up(spark, read_feed_stream(spark, f"{run}/feed", 1), store, f"{run}/checkpoint", stored)


def stream_latest_positions_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions kept current from the feed stream, last arrival wins."""
    store = _position_stream(spark, tables_dir, "stream_latest_positions_arrival", "arrival")
    return position_stream.read_positions(store)


def stream_position_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served JSON payload per cab, maintained by the arrival-order stream."""
    store = _position_stream(spark, tables_dir, "stream_position_payloads", "arrival",
                             {"payloads": position_stream.PAYLOADS})
    return position_stream.read_derived(store, "payloads", position_stream.PAYLOADS)


def stream_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live map document per map tile that holds a cab, kept current from the feed stream."""
    store = _position_stream(spark, tables_dir, "stream_map_tiles", "event", {"map_tiles": position_stream.MAP_TILES})
    return position_stream.read_derived(store, "map_tiles", position_stream.MAP_TILES)


def serve_map_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live map documents for every zoom level: crowded tiles give counts, the others list their cabs."""
    store = _position_stream(spark, tables_dir, "serve_map_clusters", "event")
    documents = tiles.cluster_documents(position_stream.read_positions(store))
    # A document is found by the folder of its zoom, and within it by the sorted tile numbers.
    store.write("map_clusters", documents.hint("rebalance", "zoom").sortWithinPartitions("zoom", "tile_x", "tile_y"), partition_by=["zoom"])
    return store.read("map_clusters").select(*documents.columns)


def stream_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips with start, end and distance, kept current from the feed stream."""
    run = new_run_dir(spark, "stream_trip_records")
    store = TableStore(spark, f"{run}/tables")
    messages = read_feed_stream(spark, _path(tables_dir, "feed_messages"))
    trip_stream.start_trip_stream(messages, store, f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return trip_stream.read_trips(store)


def stream_rollup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly activity table, kept current while the feed arrives on top of the archive."""
    run = new_run_dir(spark, "stream_rollup_tables")
    tables = rollup_stream.RollupTables(TableStore(spark, f"{run}/tables"), _pings(spark, tables_dir))
    messages = read_feed_stream(spark, _path(tables_dir, "feed_messages"))
    rollup_stream.start_rollup_stream(messages, tables, f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return tables.read("hourly")


def available_cabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabs free now, from the stream-maintained positions."""
    return positions.available_cabs(stream_latest_positions(spark, tables_dir))


def serve_position_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live map document of every cab's current position."""
    return reports.position_document(stream_latest_positions(spark, tables_dir))


def stream_decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed by a stream as typed pings, rejects set aside."""
    run = new_run_dir(spark, "stream_decode_feed")
    store = TableStore(spark, f"{run}/tables")
    messages = read_feed_stream(spark, _path(tables_dir, "feed_messages"))
    query = landing.start_landing_stream(messages, store, f"{run}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return landing.read_landed(spark, store)
