"""Keep the activity tables current while pings arrive, redoing only what they change.

A new ping changes the figures of its own hour and of the cab's next ping,
which may lie on a later date. The unit of work is therefore a cab's date. For
each one that a batch touches, the pings of that date and the last one before it
are enriched again. ``cab_hours`` holds the sums of every cab and hour, and the
last ping of each date, so the dates that follow, and the pings to carry over,
are found without reading history. ``activity`` holds the hourly, daily and monthly
rows, and is rewritten month by month.

Each distinct ping counts once. New pings are dealt to tasks together with the
stored ones of the dates they may change, by cab and date. That one shuffle tells
which pings are new, and serves the steps and sums after it. Pings are stored after the tables that depend on
them, so a batch that is interrupted is worked out again, and one whose pings
are all known changes nothing. A day of archive traces is added in the same way
as a micro-batch of the feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettrace.operators.enrich import PING_ORDER, collapse_copies, enrich_pings, facts_of, ping_order
from fleettrace.operators.feed import decode_messages
from fleettrace.operators.merging import has_file_name, unmergeable_messages
from fleettrace.operators.series import BUCKET
from fleettrace.schemas import PING_COLUMNS
from fleettrace.sources.buckets import BucketedTable, hash_bucket
from fleettrace.sources.tables import TableStore, path_exists

TRIGGER_INTERVAL = "10 seconds"
PINGS_TABLE, REJECTS_TABLE = "rollup_pings", "rollup_rejects"
CALENDAR = ("year", "month", "day", "dow", "hour")
# The columns that a row of each grain has; the others are null.
GRAINS = {"hourly": CALENDAR, "daily": ("year", "month", "day"), "monthly": ("year", "month")}
MEASURES = ("occupancy", "pickups", "dropoffs", "distance_km")
DAY_SECONDS = 86400
CAB_DATE = ["cab_id", "date"]
# Most files that a batch adds to a date.
DATE_FILES = 8
# Groups of cabs by which stored pings are left out before they are dealt.
CAB_GROUPS = 1024
_CALENDAR_SCHEMA = "year int, month int, day int, dow string, hour int"
_SUMS_SCHEMA = "pings bigint, occupied bigint, pickups bigint, dropoffs bigint, distance_km double"
_PINGS_SCHEMA = "cab_id string, lat double, lng double, occ int, ts bigint, date bigint"


def _date(ts: str = "ts") -> Column:
    """A number that grows with the date."""
    return F.expr(f"{ts} div {DAY_SECONDS}")


def _month() -> Column:
    """A number for each month; times that no calendar reaches share one."""
    return F.coalesce(F.col("year").cast("bigint") * 12 + F.col("month"), F.lit(-1))


def _sums(pings: Column, occupied: str, pickups: str, dropoffs: str) -> list[Column]:
    return [F.sum(pings).cast("bigint").alias("pings"), F.sum(occupied).cast("bigint").alias("occupied"),
            F.sum(pickups).cast("bigint").alias("pickups"), F.sum(dropoffs).cast("bigint").alias("dropoffs"),
            F.sum("distance_km").alias("distance_km")]


def cab_hours(pings: DataFrame) -> DataFrame:
    """Sums of each cab and hour over distinct ``pings``, of which some are ``stored``.

    The last hour of a date has the date's ``last`` ping. ``added`` tells whether
    an hour has pings that are not stored, and ``moved`` whether ``last`` is one.
    """
    distinct = collapse_copies(pings, DAY_SECONDS, [F.max("stored").alias("stored")])
    in_date = Window.partitionBy("cab_id", BUCKET).orderBy(*ping_order())
    marked = distinct.withColumn("is_last", F.lead("ts").over(in_date).isNull())
    facts = facts_of(enrich_pings(marked, DAY_SECONDS, keep_helpers=True, compact=True)).withColumn("date", _date())
    # One row has the last ping, so its fields are taken one by one: plain numbers are summed up without a sort.
    hours = facts.groupBy(*CAB_DATE, BUCKET, *CALENDAR).agg(
        *_sums(F.lit(1), "occ", "pickup", "dropoff"), *[F.max(F.when(F.col("is_last"), F.col(c))).alias(f"last_{c}") for c in PING_ORDER],
        F.max(~F.col("stored")).alias("added"), F.max(~F.col("stored") & F.col("is_last")).alias("moved"))
    last = F.when(F.col("last_ts").isNotNull(), F.struct(*[F.col(f"last_{c}").alias(c) for c in PING_ORDER]))
    return hours.withColumn("last", last).drop(BUCKET, *[f"last_{c}" for c in PING_ORDER])


def changed_dates(hours: DataFrame) -> DataFrame:
    """``cab_id, date`` of the ``cab_hours`` that have new pings or follow a date whose last ping is new."""
    dates = hours.groupBy(*CAB_DATE).agg(F.max("added").alias("added"), F.max("moved").alias("moved"))
    history = Window.partitionBy("cab_id").orderBy("date")
    follows = F.lag("moved", 1, False).over(history)
    return dates.withColumn("follows", follows).where("added OR follows").select(*CAB_DATE)


def activity_rows(hours: DataFrame) -> DataFrame:
    """Hourly, daily and monthly rows from sums per hour, each with its ``grain`` and ``month_no``."""
    grains = []
    for grain, keys in GRAINS.items():
        rows = hours.groupBy("month_no", *keys).agg(*_sums(F.col("pings"), "occupied", "pickups", "dropoffs"))
        missing = [F.lit(None).cast("string" if c == "dow" else "int").alias(c) for c in CALENDAR if c not in keys]
        grains.append(rows.select(F.lit(grain).alias("grain"), "month_no", *keys, *missing, (F.col("occupied") / F.col("pings")).alias("occupancy"),
                                  "pings", "occupied", "pickups", "dropoffs", "distance_km"))
    return grains[0].unionByName(grains[1]).unionByName(grains[2])


class RollupTables:
    """The activity tables and what they are kept current with."""

    def __init__(self, store: TableStore, archive: DataFrame | None = None):
        """Go on with the tables in ``store``, or start them with the pings of ``archive``."""
        self.store = store
        self.hours = BucketedTable(store, "cab_hours", f"cab_id string, date bigint, {_CALENDAR_SCHEMA}, {_SUMS_SCHEMA}, "
                                   "last struct<ts:bigint,occ:int,lat:double,lng:double>", ["cab_id", "date"], F.col("date"))
        self.activity = BucketedTable(store, "activity", f"grain string, month_no bigint, {_CALENDAR_SCHEMA}, occupancy double, {_SUMS_SCHEMA}",
                                      ["month_no"], F.col("month_no"))
        self.hours.open()
        self.activity.open()
        if archive is not None and not path_exists(store.spark, store.table_path(PINGS_TABLE)):
            self.add(archive)

    def add(self, pings: DataFrame) -> list[int]:
        """Add pings from any source; return the dates, as days since 1970, whose figures were worked out again.

        ``pings`` is read several times, which moves less than a copy of it would.
        """
        store = self.store
        pings = pings.select(*PING_COLUMNS).withColumn("date", _date())
        scratch = [store.write("near_dates", self._near(pings))]
        near = store.read("near_dates")
        carried = near.where("carry IS NOT NULL").select("cab_id", "carry.*")
        # Whether a carried ping is stored is told by the pings of its own date.
        rows = [self._stored(near).withColumn("stored", F.lit(True)), pings.withColumn("stored", F.lit(False)), carried.withColumn("stored", F.lit(False))]
        known, new, before = (r.select(*PING_COLUMNS, "stored") for r in rows)
        sums = cab_hours(known.unionByName(new).unionByName(before))
        scratch.append(store.write("new_hours", sums.join(near.select(*CAB_DATE), CAB_DATE, "left_semi")))
        hours = store.read("new_hours")
        scratch.append(store.write("changed_dates", changed_dates(hours)))
        days = store.read("changed_dates")
        dates = self.hours.buckets_of(days)
        if dates:
            self.hours.replace(days, hours.join(days, CAB_DATE, "left_semi"))
            self._update_activity(dates)
            self._store(pings.where(F.col("date").isin(dates)))
        for path in scratch:
            store.remove_version(path)
        return dates

    def _stored(self, near: DataFrame) -> DataFrame:
        """The stored pings of the dates ``near``, maybe with those of other cabs."""
        spark, path = self.store.spark, self.store.table_path(PINGS_TABLE)
        if not path_exists(spark, path):
            return spark.createDataFrame([], _PINGS_SCHEMA)
        # Two short lists select most of what is needed; a join would move every ping once more.
        group = hash_bucket(F.col("cab_id"), buckets=CAB_GROUPS)
        groups = [r[0] for r in near.select(group).distinct().collect()]
        return spark.read.schema(_PINGS_SCHEMA).parquet(path).where(F.col("date").isin(self.hours.buckets_of(near)) & group.isin(groups))

    def _store(self, pings: DataFrame) -> None:
        """Append ``pings`` without the copies among them."""
        # Equal pings meet in one task, and the tasks of a date write one file each.
        dealt = pings.withColumn("part", F.expr(f"pmod(ts div 3600, {DATE_FILES})")).repartition("date", "part").distinct()
        (dealt.drop("part").sortWithinPartitions("date", "cab_id", "ts").write.mode("append").option("compression", "zstd")
         .partitionBy("date").parquet(self.store.table_path(PINGS_TABLE)))

    def _near(self, pings: DataFrame) -> DataFrame:
        """``cab_id, date, carry``: the dates that ``pings`` may change, which are their own and those after a date that they may end.

        ``carry`` is the cab's last known ping before the date. Equal times count
        as later, so that a batch whose work was interrupted finds the same dates.
        """
        latest = pings.groupBy(*CAB_DATE).agg(F.max("ts").alias("latest"))
        known = (self.hours.read().where("last IS NOT NULL").join(latest.select("cab_id").distinct(), "cab_id", "left_semi")
                 .groupBy(*CAB_DATE).agg(F.max("last").alias("last")))
        history = Window.partitionBy("cab_id").orderBy("date")
        may_end = F.coalesce(F.col("latest") >= F.col("last.ts"), F.col("latest").isNotNull())
        return (known.join(latest, CAB_DATE, "full")
                .withColumns({"follows": F.lag(may_end, 1, False).over(history), "carry": F.lag("last").over(history)})
                .where("latest IS NOT NULL OR follows").select(*CAB_DATE, "carry"))

    def _update_activity(self, dates: list[int]) -> None:
        """Work out the hours of ``dates`` from ``cab_hours``, and the days and months that they belong to."""
        sums = ("pings", "occupied", "pickups", "dropoffs", "distance_km")
        fresh = self.hours.read(dates).withColumn("month_no", _month())
        months = fresh.select("month_no").distinct()
        # A date that is worked out again has at least the hours it had.
        redone = fresh.select("month_no", "year", "day").distinct().withColumn("redone", F.lit(True))
        same_day = [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("month_no", "year", "day")]
        kept = (self.activity.read(self.activity.buckets_of(months)).where("grain = 'hourly'").alias("a")
                .join(redone.alias("r"), same_day[0] & same_day[1] & same_day[2], "left_anti"))
        hours = fresh.select("month_no", *CALENDAR, *sums).unionByName(kept.select("month_no", *CALENDAR, *sums))
        self.activity.replace(months, activity_rows(hours))

    def apply(self, messages: DataFrame) -> list[int]:
        """Add the pings of one batch of raw messages, and set aside those that are none."""
        unmergeable_messages(messages).write.mode("append").parquet(self.store.table_path(REJECTS_TABLE))
        return self.add(decode_messages(messages).where(has_file_name(F.col("cab_id"))))

    def read(self, grain: str) -> DataFrame:
        """The ``hourly``, ``daily`` or ``monthly`` table."""
        return self.activity.read().where(F.col("grain") == grain).select(*GRAINS[grain], *MEASURES)


def start_rollup_stream(messages: DataFrame, tables: RollupTables, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps ``tables`` current; ``trigger`` defaults to every 10 seconds."""
    return (messages.writeStream.foreachBatch(lambda batch, batch_id: tables.apply(batch) and None)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
            .start())
