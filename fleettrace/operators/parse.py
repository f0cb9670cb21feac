"""Trace lines to typed pings, with bad lines set aside rather than lost.

A trace line is ``lat lng occ ts`` separated by single spaces. It is good
when it has at least four fields, the first two are plain decimals, the third
an integer that fits 32 bits and the fourth one that fits 64 bits; further
fields are ignored, even empty ones. Every other line is bad.

The shape is checked with one pattern over the whole line; the fields are
then cut with a split limited to five pieces, so a long junk line costs one
regular-expression pass and no more.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrace.sources.traces import with_cab_id

ON_ERROR_MODES = ("drop", "fail")

# Two plain decimals and two plain integers separated by single spaces; after
# the fourth field either the end of the line or a space and anything at all.
TRACE_LINE_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)? -?[0-9]+(?:\.[0-9]+)? -?[0-9]+ -?[0-9]+(?: [\s\S]*)?\z"


def _fields() -> list[Column]:
    pieces = F.split(F.col("line"), " ", 5)
    return [F.get(pieces, i) for i in range(4)]


def _typed(fields: list[Column]) -> dict[str, Column]:
    return {
        "lat": fields[0].try_cast("double"),
        "lng": fields[1].try_cast("double"),
        "occ": fields[2].try_cast("int"),
        "ts": fields[3].try_cast("bigint"),
    }


def _good(typed: dict[str, Column]) -> Column:
    shaped = F.col("line").rlike(TRACE_LINE_PATTERN)
    return F.coalesce(shaped & typed["occ"].isNotNull() & typed["ts"].isNotNull(), F.lit(False))


def classify_trace_lines(lines: DataFrame) -> DataFrame:
    """Trace-file rows with the parsed fields and a ``good`` flag.

    Adds ``lat, lng, occ, ts`` (null on a bad line), ``fields_text`` (the four
    fields as written, comma-joined) and ``good``.
    """
    fields = _fields()
    typed = _typed(fields)
    good = _good(typed)
    return with_cab_id(lines).select(
        "*",
        *[F.when(good, c).alias(n) for n, c in typed.items()],
        F.concat_ws(",", *fields).alias("fields_text"),
        good.alias("good"),
    )


def parse_pings(lines: DataFrame, on_error: str = "drop", keep_text: bool = False) -> DataFrame:
    """``cab_id, lat, lng, occ, ts`` for every good line; repeated lines repeat.

    ``on_error="fail"`` stops the job at the first bad line instead of
    dropping it. ``keep_text`` also keeps ``fields_text``, the four fields as
    written, for exports that must not reformat numbers.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error is one of {ON_ERROR_MODES}")
    fields = _fields()
    typed = _typed(fields)
    good = _good(typed)
    rows = with_cab_id(lines)
    extra = [F.concat_ws(",", *fields).alias("fields_text")] if keep_text else []
    if on_error == "fail":
        message = F.concat(F.lit("unparsable trace line in "), F.col("path"), F.lit(": "),
                           F.coalesce(F.col("line"), F.lit("<null>")))
        # The check sits inside a column every consumer reads, so it is never pruned.
        checked_ts = F.when(good, typed["ts"]).otherwise(F.raise_error(message)).cast("bigint")
        return rows.select("cab_id", typed["lat"].alias("lat"), typed["lng"].alias("lng"),
                           typed["occ"].alias("occ"), checked_ts.alias("ts"), *extra)
    return rows.where(good).select("cab_id", *[c.alias(n) for n, c in typed.items()], *extra)


def quarantine_trace_lines(lines: DataFrame) -> DataFrame:
    """``path, line`` of every bad trace-file line, repeats kept."""
    return with_cab_id(lines).where(~_good(_typed(_fields()))).select("path", "line")
