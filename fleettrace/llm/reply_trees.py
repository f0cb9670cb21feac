"""Conversations for chat training out of trees of replies.

Each message answers another one, so a tree holds as many conversations as it
has last messages. They are found with self-joins that double their reach: the
first knows every message's parent, the next its grandparent, then the
ancestors 4, 8, 16 ... steps up. A path of n messages takes about log2(n)
joins, each on message ids alone. The branches of a tree are ranked by the mean score of
their messages, and each chosen branch becomes one formatted conversation.

A conversation is the concatenation of turns ``<|role|>\\ntext<|end|>\\n``. In
roles and texts, a backslash becomes ``\\b``, ``<|`` becomes ``\\l`` and ``|>``
becomes ``\\r``, so no text can pass for a control string, and ``parse_turns``
gives back exactly what went in. Everything runs as DataFrame operations, without Python workers.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrace.llm.tables import stored, text_of

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


# What roles and texts may not hold, and what stands for it. The backslash is first to be escaped and last to return.
ESCAPES = (("\\", "\\b"), ("<|", "\\l"), ("|>", "\\r"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    pieces = F.split(formatted, r"<\|end\|>\n")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end
    return F.transform(turns, lambda t: F.struct(
        unescaped(t.substr(F.lit(len(OPEN) + 1), F.instr(t, F.lit(CLOSE)) - len(OPEN) - 1)).alias("role"),
        unescaped(t.substr(F.instr(t, F.lit(CLOSE)) + len(CLOSE), F.length(t))).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask, without anything between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescaped(formatted.substr(s["start"] + 1, s["length"]))), "")


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: ``id, up, passed`` of every message with an ancestor ``up`` 2^k steps above it.

    ``passed`` sums the scores of the 2^k messages from ``id`` up to, and without, ``up``.
    """
    parents = messages.select(F.col("id").alias("up"))
    steps = [stored(messages.select("id", F.col("parent").alias("up"), F.col("score").alias("passed")).join(parents, "up"), "reply-jumps")]
    # A path is no longer than the table, so this ends even if replies form a ring.
    for _ in range(math.ceil(math.log2(max(messages.count(), 1)))):
        if steps[-1].isEmpty():
            break
        near = steps[-1]
        far = near.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("passed").alias("more"))
        steps.append(stored(near.join(far, "up").select("id", F.col("top").alias("up"), (F.col("passed") + F.col("more")).alias("passed")), "reply-jumps"))
    return steps


def _branches(messages: DataFrame, jumps: list[DataFrame], per_tree: int) -> DataFrame:
    """``leaf, root, rank`` of the best branches of every tree."""
    replied = jumps[0].select(F.col("up").alias("id")).distinct()
    at = messages.join(replied, "id", "left_anti").select(
        F.col("id").alias("leaf"), F.col("id").alias("at"), F.lit(1).cast("bigint").alias("n"), F.lit(0.0).alias("total"))
    for k in reversed(range(len(jumps))):
        step = jumps[k].select(F.col("id").alias("at"), "up", "passed")
        at = at.join(step, "at", "left").select(
            "leaf", F.coalesce("up", "at").alias("at"), (F.col("n") + F.when(F.col("up").isNull(), 0).otherwise(2**k)).alias("n"),
            (F.col("total") + F.coalesce("passed", F.lit(0.0))).alias("total"))
    # What still has a parent hangs below a ring of replies.
    roots = messages.join(jumps[0].select("id"), "id", "left_anti").select(F.col("id").alias("at"), "score")
    best = Window.partitionBy("root").orderBy(F.col("mean").desc(), F.col("n").desc(), "leaf")
    return (at.join(roots, "at").select("leaf", F.col("at").alias("root"), "n", ((F.col("total") + F.col("score")) / F.col("n")).alias("mean"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree).select("leaf", "root", "rank"))


def _paths(branches: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``branches`` with a row for every message ``id`` of the branch and its ``height`` above the last one."""
    rows = branches.withColumns({"id": F.col("leaf"), "height": F.lit(0).cast("bigint")})
    for k in reversed(range(len(jumps))):
        both = F.array(F.struct("id", "height"), F.struct(F.col("up").alias("id"), (F.col("height") + 2**k).alias("height")))
        rows = (rows.join(jumps[k].select("id", "up"), "id", "left").select("leaf", "root", "rank", F.inline(both))
                .where(F.col("id").isNotNull()))
    return rows


def format_replies(messages: DataFrame, per_tree: int = 1, loss_role: str = "assistant", id_column: str = "message_id",
                   parent_column: str = "parent_id", role_column: str = "role", text_column: str = "text",
                   score_column: str | None = None) -> DataFrame:
    """The best ``per_tree`` conversations of every tree of replies, formatted, with their loss mask.

    Returns ``root`` (id of the first message), ``leaf`` (of the last), ``rank``
    (1 is the best branch), ``n_turns``, ``formatted`` and ``loss_spans``, an
    array of ``start, length`` in code points of ``formatted``: the texts of
    ``loss_role``.

    Null roles and texts count as empty, null scores as 0. Ties are broken by
    length, longer first, and then by id. A message whose parent is null or not
    in the table starts a tree. Of rows that share an id one is taken; rows
    without an id, and messages at or below a ring of replies, belong to no
    tree. Further columns are not read. An empty table gives no rows.
    """
    score = F.coalesce(F.col(score_column).cast("double"), F.lit(0.0)) if score_column else F.lit(0.0)
    chosen = Window.partitionBy("id").orderBy(F.col("score").desc(), "parent", "role", "text")
    rows = stored(messages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(parent_column).alias("parent"), score.alias("score"), text_of(role_column).alias("role"),
        text_of(text_column).alias("text")).withColumn("__nth", F.row_number().over(chosen)).where("__nth = 1").drop("__nth"), "reply-messages")
    jumps = _jumps(rows.select("id", "parent", "score"))
    paths = _paths(_branches(rows.select("id", "score"), jumps, per_tree), jumps)

    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(CLOSE))
    turns = paths.join(rows.select("id", (F.col("role") == loss_role).alias("bears_loss"), head.alias("head"), escaped(F.col("text")).alias("body")), "id")
    before = Window.partitionBy("leaf").orderBy(F.col("height").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length("head") + F.length("body") + len(END)).over(before), F.lit(0)) + F.length("head"))
    # A conversation is one row, so its turns meet in one task; other conversations do not.
    turn = F.struct("start", F.concat("head", "body", F.lit(END)).alias("turn"), F.length("body").alias("length"), "bears_loss")
    return (placed.groupBy("root", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("root", "leaf", "rank", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["bears_loss"]),
                                lambda t: F.struct(t["start"].cast("int").alias("start"), t["length"])).alias("loss_spans")))


def linked_turns(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """``turns`` as a tree of replies: each row of a conversation answers the row before it.

    Adds ``message_id`` and ``parent_id``, both of conversation and place. Rows
    of equal turn numbers are all kept, in the order of role and text.
    """
    order = Window.partitionBy(conversation_column).orderBy(turn_column, "role", "text")
    conversation = F.col(conversation_column).alias("conversation")
    placed = turns.withColumn("message_id", F.struct(conversation, F.row_number().over(order).alias("place")))
    place = F.col("message_id.place")
    return placed.withColumn("parent_id", F.when(place > 1, F.struct(conversation, (place - 1).alias("place"))))
