"""Decoding position-topic messages.

A message value is ``cab,lat,lng,occ,ts``, possibly wrapped in one pair of
brackets. It decodes when it has at least five comma-separated fields, a
non-empty cab id, plain decimals for lat and lng, a 32-bit integer occupancy
and a 64-bit integer time; further fields are ignored. The message key is
not used: older producers keyed messages by the whole line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECODED_COLUMNS = ("cab_id", "lat", "lng", "occ", "ts", "topic", "partition", "offset", "arrival")


# A non-empty cab id, two plain decimals and two plain integers separated by
# commas; after the fifth field either the end or a comma and anything at all.
MESSAGE_PATTERN = r"^[^,]+,-?[0-9]+(?:\.[0-9]+)?,-?[0-9]+(?:\.[0-9]+)?,-?[0-9]+,-?[0-9]+(?:,[\s\S]*)?\z"


def _bracketed() -> Column:
    value = F.col("value")
    return F.coalesce(value.startswith("(") & value.endswith(")"), F.lit(False))


def _body() -> Column:
    return F.when(_bracketed(), F.expr("substring(value, 2, char_length(value) - 2)")).otherwise(F.col("value"))


def _typed(body: Column) -> dict[str, Column]:
    pieces = F.split(body, ",", 6)
    return {
        "cab_id": F.get(pieces, 0),
        "lat": F.get(pieces, 1).try_cast("double"),
        "lng": F.get(pieces, 2).try_cast("double"),
        "occ": F.get(pieces, 3).try_cast("int"),
        "ts": F.get(pieces, 4).try_cast("bigint"),
    }


def _decoded(body: Column, typed: dict[str, Column]) -> Column:
    shaped = body.rlike(MESSAGE_PATTERN)
    return F.coalesce(shaped & typed["occ"].isNotNull() & typed["ts"].isNotNull(), F.lit(False))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages plus the decoded fields (null unless decoded), ``bracketed`` and ``decoded``."""
    body = _body()
    typed = _typed(body)
    decoded = _decoded(body, typed)
    return messages.select(
        "*",
        _bracketed().alias("bracketed"),
        *[F.when(decoded, c).alias(n) for n, c in typed.items()],
        F.col("timestamp").alias("arrival"),
        decoded.alias("decoded"),
    )


def decode_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed pings of the messages that decode, with topic coordinates and arrival time.

    ``keep_text`` also keeps ``fields_text``, the four numbers as written.
    """
    body = _body()
    typed = _typed(body)
    pieces = F.split(body, ",", 6)
    extra = [F.concat_ws(",", *[F.get(pieces, i) for i in range(1, 5)]).alias("fields_text")] if keep_text else []
    return (messages.where(_decoded(body, typed))
            .select(*[c.alias(n) for n, c in typed.items()], "topic", "partition", "offset",
                    F.col("timestamp").alias("arrival"), *extra))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, value`` of the messages that do not decode."""
    body = _body()
    return (messages.where(~_decoded(body, _typed(body)))
            .select("topic", "partition", "offset", "key", "value"))


def to_messages(pings_with_text: DataFrame) -> DataFrame:
    """Keyed topic records for pings: key = cab id, value = ``cab,lat,lng,occ,ts``.

    The numbers are the trace fields exactly as written (``fields_text``).
    """
    return pings_with_text.select(
        F.col("cab_id").alias("key"),
        F.concat_ws(",", F.col("cab_id"), F.col("fields_text")).alias("value"))
