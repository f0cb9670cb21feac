"""Mixing sources to target weights by Poisson replication.

Every document of a source is repeated a random number of times, drawn from a
Poisson distribution whose mean is the rate that brings the source to its
target. The draw inverts the distribution at a number hashed from the document
and a seed, so it needs no state and comes out the same on every run. The
copies are then shuffled over the whole table.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrace.llm.tables import stored

# Most copies of a document that one task makes at a time.
CHUNK = 1000


def unit_number(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def poisson_terms(rate: Column) -> Column:
    """``k, term``: the Poisson probabilities of the numbers k that matter at this rate.

    Numbers further than 12 standard deviations (and 40) from the mean have no
    weight at double precision. So the terms grow with the root of the rate.
    """
    reach = F.sqrt(rate) * 12 + 40
    numbers = F.sequence(F.greatest(F.floor(rate - reach), F.lit(0)), F.floor(rate + reach))

    def term(k: Column) -> Column:
        # The factorial by Stirling's series, which is exact at double precision from 10 on.
        series = k * F.log(k) - k + F.log(k * 2 * math.pi) / 2 + 1 / (12 * k) - 1 / (360 * F.pow(k, F.lit(3))) + 1 / (1260 * F.pow(k, F.lit(5)))
        small = F.element_at(F.array(*[F.lit(math.lgamma(n + 1)) for n in range(10)]), (F.least(k, F.lit(9)) + 1).cast("int"))
        return F.exp(k * F.log(rate) - rate - F.when(k < 10, small).otherwise(series))

    return F.transform(numbers, lambda k: F.struct(k.alias("k"), term(k.cast("double")).alias("term")))


def with_steps(rates: DataFrame) -> DataFrame:
    """``source, rate`` plus ``least`` and ``steps``: the distribution function from the number ``least`` on."""
    upto = Window.partitionBy("source").orderBy("k")
    terms = rates.select("source", "rate", F.inline(poisson_terms(F.col("rate")))).withColumn("step", F.sum("term").over(upto))
    return terms.groupBy("source", "rate").agg(F.min("k").alias("least"), F.array_sort(F.collect_list("step")).alias("steps"))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None, temperature: float,
                 source_column: str, text_column: str) -> DataFrame:
    """``source, rate, least, steps``: the mean repetitions that give each source its share of the bytes."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 1  # one more, so empty texts count too
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        weight = F.pow(F.col("bytes"), F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    weighed = stored(sizes.withColumn("weight", weight), "mix-sources")
    total = weighed.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:  # no rows, or no source with a weight
        return with_steps(weighed.limit(0).withColumn("rate", F.lit(1.0)))
    rate = F.col("weight") / F.lit(total["weight"]) * F.lit(float(total["bytes"])) / F.col("bytes")
    # A source without a weight is not in the table, and so none of its documents is.
    return stored(with_steps(weighed.select("source", rate.alias("rate")).where("rate > 0")), "mix-rates")


def repeated(docs: DataFrame, number: str, copy: str) -> DataFrame:
    """Each row as often as column ``number`` says, with the number of its ``copy`` from 1 in its place.

    The copies of a row that has very many are made by many tasks.
    """
    columns, chunk = [c for c in docs.columns if c != number], F.col("__chunk")
    few = docs.where(F.col(number).between(1, CHUNK)).select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(number))).alias(copy))
    # A stated number of partitions, as adaptive execution would join rows that are small before they are repeated.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = (docs.where(F.col(number) > CHUNK).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"({number} - 1) div {CHUNK}"))).alias("__chunk"))
            .repartition(tasks, "__chunk")
            .select(*columns, F.explode(F.sequence(chunk * CHUNK + 1, F.least((chunk + 1) * CHUNK, F.col(number)))).alias(copy)))
    return few.unionByName(many)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                seed: int = 42, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", copy_column: str = "copy") -> DataFrame:
    """``docs`` repeated and dropped so that sources have their target shares, in random order, plus ``copy_column``.

    weights: the target share of each source, in any unit; sources that it does
    not name get none. Without it, a source's share is its bytes to the power
    ``temperature``, which lifts small sources and holds back large ones. The
    expected size of the result is that of the input.

    ``copy_column`` counts a document's copies from 1. A null source is a source of its
    own, and null texts count as empty. Rows equal in id and text are drawn
    alike. An empty table stays empty. A column of ``docs`` named like it is
    replaced; other columns are kept.
    """
    docs = docs.drop(copy_column)
    rates = source_rates(docs, weights, temperature, source_column, text_column).select(
        F.col("source").alias("__source"), F.col("least").alias("__least"), F.col("steps").alias("__steps"))
    identity = [F.col(id_column), F.col(text_column)]
    drawn = unit_number(*identity, F.lit(seed))
    # The rates are a stored table with one row per source: Spark broadcasts it while it is small.
    counted = docs.join(rates, F.col(source_column).eqNullSafe(F.col("__source"))).withColumn(
        "__n", F.col("__least") + F.size(F.filter("__steps", lambda s: s <= drawn)))
    copies = repeated(counted.select(*docs.columns, "__n"), "__n", copy_column).withColumn(copy_column, F.col(copy_column).cast("int"))
    place = F.xxhash64(*identity, copy_column, F.lit(seed + 1))
    return copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").drop("__place")
