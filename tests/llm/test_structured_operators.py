"""Manifests, infilling and reply trees against plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleettrace.llm import queries
from fleettrace.llm.infilling import Infilling, fill_in_middle, restore, restore_texts, swap_segments, transform
from fleettrace.llm.manifest import build_manifest, folded
from fleettrace.llm.reply_trees import format_replies, loss_text, parse_turns


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- manifest

def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings level by level."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, place in enumerate(at):
            run = place // 16 * 16
            paths[k].append(("".join(level[run:place]), "".join(level[place + 1:run + 16])))
        at = [place // 16 for place in at]
        level = [sha("".join(level[k:k + 16])) for k in range(0, len(level), 16)]
    return level[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """``doc_id, leaf, subroot, root, proof_sha256`` of ``(doc_id, source, lang, n_chars, text)`` rows."""
    groups = defaultdict(list)
    for row in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
        groups[row[1]].append((row[0] is not None, row[0] or 0, sha("".join(fields)), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([m[2] for m in sorted(groups[n])]) for n in names]
    root, upper = plain_tree([t[0] for t in trees])
    return [(member[3], member[2], subroot, root, sha("".join(a + b for a, b in path + above)))
            for n, (subroot, paths), above in zip(names, trees, upper) for member, path in zip(sorted(groups[n]), paths)]


SIZES = {None: 2, "one": 1, "ß": 3, "sixteen": 16, "more": 17, "block": 256, "over": 257, "many": 4400}


def test_manifest_equals_a_plain_tree(spark, table):
    rows, k = [], 0
    for source, size in SIZES.items():
        for _ in range(size):
            rows.append((k, f"Text {k % 50}", "en" if k % 3 else None, source, k % 7 or None))
            k += 1
    # Repeated rows, a repeated id, null ids and texts, and a very long text.
    rows += [rows[5], rows[5], (3, "other", None, "ß", 1), (None, None, None, None, None), (None, "x", "en", "more", 2), (k, "word " * 50_000, "en", "one", None)]
    random.Random(1).shuffle(rows)
    docs = table(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(
        {c: F.lit("other") for c in ("tree", "total", "place", "node", "item", "path")})
    got = queries.verify_documents(docs.withColumn("seen", F.lower("text")), "seen").collect()
    want = plain_manifest([(d, s, l, n, t) for d, t, l, s, n in rows])
    assert Counter(r[:5] for r in got) == Counter(want)
    text_of = defaultdict(set)
    for row in rows:
        text_of[row[0]].add(row[1])
    for r in got:
        if len(text_of[r.doc_id]) == 1:
            (text,) = text_of[r.doc_id]
            assert r.verified == (text is None or text == text.lower()) == (r.folded_root == r.root)


def test_many_groups_form_a_tree_of_their_own(spark):
    rows = spark.range(700).select(F.col("id"), (F.col("id") % 350).cast("string").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    got = build_manifest(rows, "leaf", "source", ["id"]).withColumn("again", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 700 and len({r.subroot for r in got}) == 350
    names = sorted({str(k % 350) for k in range(700)})
    root, _ = plain_tree([plain_tree([sha(str(k)) for k in range(700) if str(k % 350) == n])[0] for n in names])
    assert {r.root for r in got} == {r.again for r in got} == {root}


def test_manifest_of_one_row_and_of_none(spark, no_documents):
    one = spark.range(1).select("id", F.lit(None).cast("string").alias("source"), F.lit("ab").alias("leaf"))
    assert [tuple(r) for r in build_manifest(one, "leaf", "source", ["id"]).collect()] == [(0, None, "ab", "ab", "ab", [])]
    assert queries.verify_documents(no_documents, "text").count() == 0


# --- infilling

def plain_infilling(doc_id, text: str) -> tuple:
    h = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form, output = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return len(text), form, a, b - a, sha(output), sha(text)


def test_infilled_documents_equal_plain_slices(spark, crowded, table, scratch):
    # Texts made up to look like sentinels, whole or in part.
    tricky = ["<P>", "a<S>b", "<M", "P>", "<", "<P<S<M", "><<>", "é<😀>漢", "<<P", "S>M>"]
    more = table([(100 + k, tricky[k % 10] * (1 + k % 3), None, None, None) for k in range(200)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = crowded.unionByName(more, allowMissingColumns=True)
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = Counter(tuple(r) for r in queries.infill_documents(spark, scratch).collect())
    assert got == Counter((r.doc_id, *plain_infilling(r.doc_id, r.text or "")) for r in docs.select("doc_id", "text").collect())
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("cuts", [(0, 0, 0), (0, 3, 7), (2, 2, 7), (2, 7, 7), (1, 4, 6)])
def test_segments_swap_in_place(cuts):
    start, border, end = cuts
    buffer = bytearray(b"abcdefg")
    swap_segments(buffer, start, border, end)
    assert buffer == b"abcdefg"[:start] + b"abcdefg"[border:end] + b"abcdefg"[start:border] + b"abcdefg"[end:]


def test_infilling_with_other_sentinels_restores_every_text():
    how = Infilling(seed=5, plain_percent=0, suffix_first_percent=50, prefix="<|pre|>", suffix="<|suf|>", middle="<|mid|>")
    draw = random.Random(2)
    for k in range(2000):
        text = "".join(draw.choice("<|pre>sufmid é😀") for _ in range(draw.randrange(30)))
        output, form, *_ = transform(text, k, how)
        assert restore(output.decode(), form, how).decode() == text


def test_infilling_no_documents(no_documents):
    assert restore_texts(fill_in_middle(no_documents)).count() == 0


# --- reply trees

MESSAGES = "message_id long, parent_id long, role string, text string, score double"


def plain_branches(rows: list[tuple], per_tree: int) -> dict:
    """Root and leaf of the best branches, with their texts."""
    by_id = {r[0]: r for r in rows}
    replied = {r[1] for r in rows if r[1] in by_id}
    found = defaultdict(list)
    for leaf in by_id.keys() - replied:
        path = [leaf]
        while by_id[path[-1]][1] in by_id:
            path.append(by_id[path[-1]][1])
        mean = sum(by_id[k][4] or 0 for k in path) / len(path)
        found[path[-1]].append((-mean, -len(path), leaf, [(by_id[k][2] or "", by_id[k][3] or "") for k in reversed(path)]))
    return {(root, leaf): (rank, turns) for root, branches in found.items()
            for rank, (_, _, leaf, turns) in enumerate(sorted(branches)[:per_tree], 1)}


def test_best_branches_of_random_trees(spark, table):
    draw, rows = random.Random(3), []
    for k in range(400):  # made-up messages, some of them answers to one that is missing
        parent = None if k % 40 == 0 else 9999 if k % 97 == 0 else draw.randrange(max(0, k - draw.choice([1, 1, 1, 30])), k)
        text = draw.choice(["hello", "", None, "<|end|>\n", "\\l<|assistant|>\n", "a\\b|>", "é😀" * 5, "<", "|"])
        rows.append((k, parent, draw.choice(["user", "assistant", None, "<|x|>\n"]), text, draw.choice([None, 0.5, 1.0, 2.0])))
    rows += [(1000 + k, 1000 + k - 1 if k else None, "user", str(k), None) for k in range(70)]  # a long chain
    messages = table(rows, MESSAGES).withColumns({c: F.lit("other") for c in ("id", "parent", "root", "leaf", "rank", "up")})
    got = (format_replies(messages, per_tree=2, score_column="score")
           .withColumns({"turns": parse_turns(F.col("formatted")), "loss": loss_text(F.col("formatted"), F.col("loss_spans"))}).collect())
    want = plain_branches(rows, 2)
    assert {(r.root, r.leaf): (r["rank"], [tuple(t) for t in r.turns]) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.n_turns == len(r.turns)
        assert r.loss == "".join(text for role, text in want[r.root, r.leaf][1] if role == "assistant")


def test_rings_repeats_and_missing_ids_do_not_stop_formatting(table):
    # Made-up messages: 1 and 2 answer each other and 3 answers them; 5 stands twice; one has no id.
    rows = [(1, 2, "user", "a", None), (2, 1, "user", "b", None), (3, 2, "user", "c", None), (4, None, "user", "d", None),
            (5, 4, "assistant", "e", 1.0), (5, 4, "assistant", "f", 0.0), (None, 4, "user", "g", None)]
    (row,) = format_replies(table(rows, MESSAGES), score_column="score").collect()
    assert (row.root, row.leaf, row.formatted) == (4, 5, "<|user|>\nd<|end|>\n<|assistant|>\ne<|end|>\n")
    assert format_replies(table([], MESSAGES)).count() == 0


def test_formatted_conversations_read_back_exactly(spark, data_root):
    turns = spark.read.parquet(str(data_root / "odd" / "conversations.parquet"))
    conversations = defaultdict(list)
    for r in turns.collect():
        conversations[r.conv_id].append((r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in queries.format_conversations(turns).collect()}
    assert got.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        said = [(role, text) for *_, role, text in sorted(rows)]
        loss = "".join(text for role, text in said if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss)) and r.formatted_chars > len(loss)
