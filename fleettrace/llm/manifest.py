"""Merkle manifest of a table: a digest per row, folded into one root, with a proof per row.

Rows of a group (a source, say) stand in a fixed order and are the leaves of
the group's tree. While a tree has more than one node, every 16 consecutive
nodes become the digest of their digests. The roots of the groups, in group
order, are the leaves of one more tree, whose root names the whole table.

A level of a tree is kept in aligned blocks of 256 nodes, each one string of
concatenated hex digests. Digests have a fixed width, so the children of a
parent, and the siblings to the left and right of a node, are substrings. Two
levels are folded inside a block; the blocks' tops are the nodes of the next
pass. A pass shuffles 1/256 of the digests of the pass before it, and no task
holds more than a block at a time, however large a group is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.tables import stored
from fleettrace.operators.ordering import with_position

FAN, WIDTH = 16, 64  # children of a node; hex digits of a digest
BLOCK = FAN * FAN
PATH = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row: of each value ``-`` if it is null, else its UTF-8 byte count, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """Hex SHA-256 of all sibling digests of ``path``, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _parents(level: Column) -> Column:
    """The next level of a block: the digest of every run of 16 nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(level.substr(k * FAN * WIDTH + 1, F.lit(FAN * WIDTH)), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """The nodes of a block's ``level`` that share the run of the node at ``place``, on its left and right."""
    inside = place % FAN
    return F.struct(level.substr((place - inside) * WIDTH + 1, inside * WIDTH).alias("left"),
                    level.substr((place + 1) * WIDTH + 1, (FAN - 1 - inside) * WIDTH).alias("right"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree, total, place, node`` and maybe ``item``) gathered in blocks with their level strings."""
    members = F.struct(*[c for c in nodes.columns if c not in ("tree", "total")])
    total = F.col("total")
    return (nodes.groupBy("tree", "total", F.expr(f"place div {BLOCK}").alias("block"))
            .agg(F.array_sort(F.collect_list(members), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("members"))
            .withColumn("low", F.array_join("members.node", ""))
            .withColumn("high", F.when(total > 1, _parents(F.col("low"))))
            .withColumn("top", F.when(total == 1, F.col("low")).when(total <= FAN, F.col("high")).otherwise(_parents(F.col("high")))))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, pass by pass from the leaves to the roots."""
    passes = []
    while True:
        passes.append(stored(_blocks(nodes), "manifest-blocks"))
        nodes = passes[-1].where(F.col("total") > BLOCK).select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("place"), F.col("top").alias("node"))
        if nodes.isEmpty():
            return passes


def _roots(passes: list[DataFrame]) -> DataFrame:
    """``tree, node``: the root of every tree. A tree ends in the pass in which it fits one block."""
    ends = [blocks.where(F.col("total") <= BLOCK).select("tree", F.col("top").alias("node")) for blocks in passes]
    roots = ends[0]
    for more in ends[1:]:
        roots = roots.unionByName(more)
    return roots


def _leaves(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of all trees with their ``path``, by walking down from ``roots``.

    ``roots`` has each tree's own ``path`` (from its root on) and further
    columns, which every leaf of the tree gets.
    """
    extra = [c for c in roots.columns if c not in ("tree", "path")]
    ended = roots.select("tree", F.lit(0).cast("bigint").alias("block"), F.lit(True).alias("ended"), "path", *extra)
    above, total, at = ended, F.col("total"), F.col("at")
    for blocks in reversed(passes):
        low, high = _siblings(F.col("low"), at), _siblings(F.col("high"), F.floor(at / FAN).cast("int"))
        own = F.when(total == 1, F.array().cast(PATH)).when(total <= FAN, F.array(low)).otherwise(F.array(low, high))
        nodes = (blocks.withColumn("ended", total <= BLOCK).join(above, ["tree", "block", "ended"])
                 .select("*", F.posexplode("members").alias("at", "member"))
                 .select("tree", "member", F.concat(own, "path").alias("path"), *extra))
        above = nodes.select("tree", F.col("member.place").alias("block"), F.lit(False).alias("ended"), "path", *extra).unionByName(ended)
    return nodes


def build_manifest(rows: DataFrame, leaf: str, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` plus ``subroot``, ``root`` and ``path``: the digests they fold into, and the siblings on the way.

    ``leaf`` names the column of row digests (see ``row_digest``). The leaves
    of each ``group`` ascend by ``order``, nulls first, and then by digest, so
    repeated rows are leaves of their own. Null is a group like any other and
    comes first; groups ascend by the bytes of their UTF-8 text. A lone leaf
    is its tree's root. An empty table gives no rows. Pass only the columns
    that the proofs need, as they are kept with the digests; theirs may have
    any names but ``subroot``, ``root`` and ``path``, which are replaced.
    """
    item = F.struct(*[c for c in rows.columns if c not in ("subroot", "root", "path")])
    keyed = stored(rows.select(F.col(group).alias("group"), F.col(leaf).alias("node"), item.alias("item")), "manifest-leaves")
    keys = [F.col("group").asc_nulls_first(), *[F.col("item")[c].asc_nulls_first() for c in order], F.col("node")]
    placed = with_position(keyed, keys)
    # One row per group. Stored, so that Spark knows its size and broadcasts it only when it is small.
    groups = stored(placed.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("total")), "manifest-groups")
    leaves = placed.alias("l").join(groups.alias("g"), F.expr("l.group <=> g.group")).select(
        "tree", "total", (F.col("position") - F.col("tree")).alias("place"), "node", "item")
    passes = _grow(leaves)

    # A group's first position orders the groups, and is the item that leads back to them.
    subroots = with_position(_roots(passes), [F.col("tree")])
    upper = _grow(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(groups.count()).cast("bigint").alias("total"),
                                  (F.col("position") - 1).alias("place"), "node", F.struct("tree").alias("item")))
    top = _roots(upper).select("tree", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))
    ends = _leaves(upper, top).select(F.col("member.item.tree").alias("tree"), "path", F.col("member.node").alias("subroot"), "root")
    return _leaves(passes, stored(ends, "manifest-subroots")).select("member.item.*", "subroot", "root", "path")
