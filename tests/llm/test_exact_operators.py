"""Sharding, token counts, packing, vector search and both deduplications against brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleettrace.llm import exact_dedup, packing, queries, sharding, simhash, tables, vector_search
from fleettrace.llm.packing import Limits, fill_sequences, pack_documents
from fleettrace.llm.tables import numbered
from fleettrace.llm.token_counts import PrefixCounter, count_prefixes, counts_from, fit_tokens, longest_within


# --- sharding

@pytest.mark.parametrize("n", [1, 2, 3, 10, 17, 1000])
def test_permutation_is_one_to_one(spark, n):
    got = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 7)).collect()]
    assert sorted(got) == list(range(n))
    assert n < 10 or got != sorted(got)


def test_shards_are_even_gapless_and_reproducible(spark, crowded):
    first = sharding.assign_shards(crowded.select("doc_id", "text"), 4, ["doc_id"])
    again = sharding.assign_shards(crowded.select("doc_id", "text").repartition(5), 4, ["doc_id"])
    rows = [tuple(r) for r in first.collect()]
    assert Counter(rows) == Counter(tuple(r) for r in again.collect())
    slots = defaultdict(list)
    for *_, shard, slot in rows:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(4)]
    assert sum(sizes) == crowded.count() and max(sizes) - min(sizes) <= 1
    assert sharding.assign_shards(crowded, 4, ["doc_id"]).count() == len(rows)


def test_sharding_an_empty_table(no_documents):
    assert sharding.assign_shards(no_documents, 4, ["doc_id"]).count() == 0


def test_whole_documents_are_sharded(spark, crowded, scratch, monkeypatch):
    crowded.write.parquet(f"{scratch}/documents.parquet")
    sharded = []
    monkeypatch.setattr(queries, "assign_shards", lambda rows, *a: sharded.append(rows.columns) or sharding.assign_shards(rows, *a))
    got = queries.shard_documents(spark, scratch).collect()
    assert sharded == [crowded.columns]
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r.doc_id, len((r.text or "").encode()) + 8) for r in crowded.collect())


# --- token counts

def test_every_prefix_counts_as_the_tokenizer_does(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        counter = PrefixCounter(f.read())
    draw = random.Random(5)
    texts = ["", " ", "  ", "▁x", " a  b\n\nc\td ", "漢字漢字 é ﬁ \x00", "<s>hi</s>", "a" * 200, "the " * 20, " \n a", "x \ny"]
    texts += ["".join(draw.choice("aeinrst  \n.,é漢") for _ in range(80)) for _ in range(60)]
    for text in texts:
        want = [len(counter.model.encode(text[:k])) for k in range(len(text) + 1)]
        counts = counts_from(counter.steps(text), len(text))
        assert [0, *counts] == want, text
        for limit in (0, 1, 3, 10):
            longest = max(k for k, n in enumerate(want) if n <= limit)
            assert longest_within(counts, limit) == longest, (text, limit)
    # No vocabulary at hand has such a step, so a word is made up that does.
    counter.words["odd"] = [1, 0, 300, -299]
    assert counts_from(counter.steps("the odd"), 7).tolist() == [*counts_from(counter.steps("the"), 3), 2, 2, 302, 3]


def test_pieces_follow_each_other_as_their_merges_say(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        counter = PrefixCounter(f.read())
    draw, ids = random.Random(6), list(counter.pieces)
    for k in range(5000):
        a, b = (draw.choice(ids[:300 if k % 2 else None]) for _ in range(2))
        both = [counter.pieces[a], counter.pieces[b]]
        assert counter._may_follow(a, b) == (counter._merged("".join(both)) == both), both


def test_token_counts_of_odd_documents(crowded, no_documents, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = count_prefixes(crowded, path)
    texts = [(r.doc_id, r.text or "") for r in crowded.collect()]
    for limit in (3, 100):  # both answered from the same counts
        got = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in fit_tokens(counted, limit).collect())
        assert got == Counter((k, len(t.encode()), n := len(model.encode(t)), n > limit) for k, t in texts)
    assert fit_tokens(count_prefixes(no_documents, path), 100).count() == 0


# --- packing

def test_sequences_keep_every_limit():
    draw = np.random.default_rng(3)
    sizes = np.stack([draw.integers(1, 100, 500), np.ones(500, int), draw.integers(0, 40, 500)], 1)
    sizes[:, 2] = np.minimum(sizes[:, 2], sizes[:, 0])
    capacity = np.array([128, 5, 50])
    groups = fill_sequences(sizes, capacity)
    assert sorted(k for g in groups for k in g) == list(range(500))
    assert all((sizes[g].sum(0) <= capacity).all() for g in groups)
    # The scarcest dimension bounds what any packing can reach.
    assert len(groups) <= 1.2 * (sizes.sum(0) / capacity).max()


def test_packed_ids_give_back_every_document(crowded, no_documents, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(crowded, path, Limits(256, 8, 256)).collect()
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (0,))
                   for r in crowded.collect())
    pieces = defaultdict(list)
    for r in rows:
        ids = tuple(np.frombuffer(r.ids, "<u4").tolist())
        assert len(ids) == r.length
        pieces[(r.doc_id, r.doc_tokens)].append((r.start, ids))
    assert Counter(i for p in pieces.values() for _, ids in p for i in ids) == Counter(
        i for (_, ids), n in want.items() for i in ids * n)
    for (doc, ids), n in want.items():
        for start in range(0, len(ids), 256):
            assert pieces[(doc, len(ids))].count((start, ids[start:start + 256])) >= n
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert len(own) <= 8 and sum(n for _, n in own) <= 256
        assert all(offset == sum(n for _, n in own[:k]) for k, (offset, _) in enumerate(own))
    assert pack_documents(no_documents, path).count() == 0


def test_endless_white_space_is_packed_as_the_tokenizer_splits_it(table, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = [" " * 2_000_000, "\n" * 1_000_000 + "end", "short"]
    rows = pack_documents(table([(k, t, None, None, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"), path).collect()
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)), "<u4")
        assert ids.tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]


def test_context_rows_bear_no_loss(table, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    turns = table([(k, "some words of a made-up turn " * 3, k % 4 == 0) for k in range(200)], "doc_id long, text string, answer boolean")
    rows = pack_documents(turns, path, Limits(400, 50, 60), loss_column="answer").collect()
    loss, total = Counter(), Counter()
    for r in rows:
        total[r.sequence_id] += r.length
        loss[r.sequence_id] += r.length if r.doc_id % 4 == 0 else 0
    assert sum(total.values()) == sum(r.length for r in rows) and max(total.values()) <= 400 and max(loss.values()) <= 60


# --- vector search

def brute_nearest(rows, k):
    usable = [(i, v, [int(np.floor(256 * float(x))) for x in e]) for i, (v, e) in enumerate(rows)
              if e is not None and all(x is not None and np.isfinite(x) for x in e)]
    want = Counter()
    for i, query, a in usable:
        if query is not None and query % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), v is None, v or 0) for j, v, b in usable if j != i)
            want.update((query, rank, None if none else v, -s) for rank, (s, none, v) in enumerate(scores[:k], 1))
    return want


def test_search_finds_the_exact_top(table, monkeypatch):
    draw = np.random.default_rng(1)
    rows = [(k, draw.normal(0, 0.2, 6).astype(np.float32).tolist()) for k in range(1500)]
    rows += [(k, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0]) for k in range(2000, 2300)]  # ties by the hundred
    rows += [(50, rows[50][1]), (7, rows[7][1]), (None, rows[8][1]), (3000, None), (3050, [float("nan")] * 6),
             (3100, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3150, [float("inf")] * 6), (3200, [0.1, 0.2])]
    vectors = table(rows, "vec_id long, embedding array<float>")
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    got = vector_search.search(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)), 5)
    assert Counter(tuple(r) for r in got.collect()) == brute_nearest(rows, 5)


def test_later_ranges_skip_what_cannot_reach_the_kth_score(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    draw = np.random.default_rng(4)
    queries, own = draw.integers(0, 9, (20, 8)), np.full(20, -1)
    values = np.concatenate([draw.integers(0, 9, (300, 8)) * 9, draw.integers(0, 9, (300, 8))])  # the second half scores lower
    ids = np.arange(600)
    first, alone, later = (vector_search.Range(ids[s], ids[s], values[s]) for s in (slice(0, 300), slice(300, 600), slice(300, 600)))
    known = np.full(20, vector_search.LOWEST)
    query, at, scores = first.top(queries, own, 5, known)
    alone.top(queries, own, 5, np.full(20, vector_search.LOWEST))
    later.top(queries, own, 5, known)
    assert later.scored < alone.scored / 4
    best = -np.sort(-(queries @ values.T), axis=1)[:, :5]
    assert (known == best[:, -1]).all() and all(sorted(scores[query == k], reverse=True) == best[k].tolist() for k in range(20))


def test_queries_go_in_rounds_of_bounded_size(table, monkeypatch):
    draw = random.Random(5)
    rows = [(k, [draw.choice([-1.0, 0.5, 2.0]) for _ in range(4)]) for k in range(600)]
    vectors = table(rows, "vec_id long, embedding array<double>")
    search = lambda: sorted(map(tuple, vector_search.search(vectors, F.col("vec_id") % 5 == 0, 3).collect()))
    whole, labels, store = search(), [], vector_search.stored
    monkeypatch.setattr(vector_search, "QUERIES", 16)
    monkeypatch.setattr(vector_search, "ROUND_BYTES", 1024)
    monkeypatch.setattr(vector_search, "stored", lambda df, label: labels.append(label) or store(df, label))
    assert search() == whole and labels.count("vector-matches") >= 3


def test_search_over_few_or_no_vectors(table):
    is_query = F.col("vec_id") % 50 == 0
    kind = "vec_id long, embedding array<float>"
    assert vector_search.search(table([], kind), is_query, 5).count() == 0
    two = vector_search.search(table([(0, [1.0]), (1, [2.0])], kind), is_query, 5).collect()
    assert [tuple(r) for r in two] == [(0, 1, 1, 256 * 512)]


# --- exact deduplication

def test_filter_holds_its_keys_and_few_others():
    draw = np.random.default_rng(2)
    for n in (0, 1, 2, 5, 100, 50_000):
        keys = draw.integers(-2 ** 63, 2 ** 63, n)
        blob = exact_dedup.build_filter(keys)
        assert exact_dedup.in_filter(blob, keys).all()
        others = draw.integers(-2 ** 63, 2 ** 63, 20_000)
        assert exact_dedup.in_filter(blob, others).mean() < 0.01
    assert len(blob) < 1.3 * 50_000


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_copies_match_a_plain_grouping(crowded, batches):
    groups = defaultdict(list)
    for r in crowded.collect():
        text = r.text or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), r.doc_id is None, r.doc_id or 0))
    want = Counter()
    for text, rows in groups.items():
        keep = min(rows)
        for row in rows:
            want[(None if row[1] else row[2], None if keep[1] else keep[2], len(rows), hashlib.sha256(text.encode()).hexdigest())] += 1
    got = exact_dedup.find_copies(crowded, batches).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == dict.fromkeys((r.text_sha256 for r in got), 1)
    left = exact_dedup.drop_copies(crowded, batches)
    assert left.columns == crowded.columns and left.count() == len(groups)


def test_texts_are_compared_beyond_their_digests(table):
    texts = table([(0, "one"), (1, "one"), (2, "two")], "__row long, text string")
    same, forged = (table([("a", [0, other])], "sha string, rows array<long>") for other in (1, 2))
    exact_dedup.check_bytes(same, texts)
    with pytest.raises(ValueError, match="SHA-256"):
        exact_dedup.check_bytes(forged, texts)


def test_no_documents_have_no_copies(no_documents):
    assert exact_dedup.find_copies(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0


# --- SimHash

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    own = list(root)
    for k, a in enumerate(own):
        for b in own[k + 1:]:
            if (a ^ b).bit_count() <= radius:
                a_, b_ = find(a), find(b)
                root[max(a_, b_)] = min(a_, b_)
    return {p: find(p) for p in own}


def test_near_copies_match_all_pairs(crowded):
    rows = crowded.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = plain_components(prints, 3)
    smallest = {}
    for r, p in zip(rows, prints):
        smallest[group[p]] = min(smallest.get(group[p], 1 << 62), 1 << 62 if r.doc_id is None else r.doc_id)
    got = simhash.near_duplicates(crowded).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == Counter(
        (r.doc_id, f"{p:016x}", smallest[group[p]]) for r, p in zip(rows, prints))
    assert sum(r.kept for r in got) == len(smallest)
    assert simhash.drop_near_duplicates(crowded).count() == len(smallest)


def test_no_link_is_lost_between_tiles(spark, table, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    monkeypatch.setattr(simhash, "BAND_GROUP", 64)
    draw = random.Random(4)
    prints = {0}
    for _ in range(12):  # chains of near fingerprints, some long, among strangers
        p = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 40])):
            prints.add(p)
            p ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
    prints |= {1 << b for b in range(64)} | {draw.getrandbits(64) for _ in range(300)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    found = simhash.components(simhash.links(table([(v,) for v in signed.values()], "print long"))).collect()
    root = {r.node: r.root for r in found}
    groups = defaultdict(set)
    for p, r in plain_components(sorted(prints), 3).items():
        groups[r].add(signed[p])
    for own in groups.values():
        assert {root.get(v, v) for v in own} == {min(own)}


def test_row_ids_are_stable_between_scans(crowded):
    one, two = ({tuple(r) for r in numbered(crowded).select("__row", *c).collect()} for c in (["doc_id"], ["doc_id"]))
    assert one == two
    narrow = {r[0] for r in numbered(crowded).select("__row").collect()}
    assert narrow == {r[0] for r in one}


@pytest.fixture()
def splits_change(spark, monkeypatch):
    """After the first table that is stored, every scan reads small files together instead of apart."""
    setting, new_run_dir, runs = "spark.sql.files.minPartitionNum", tables.new_run_dir, []

    def counted(*args):
        runs.append(args)
        spark.conf.set(setting, "64" if len(runs) == 1 else "1")
        return new_run_dir(*args)

    monkeypatch.setattr(tables, "new_run_dir", counted)
    yield
    spark.conf.unset(setting)


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_duplicates])
def test_dropping_copies_outlives_a_change_of_splits(drop, splits_change, table):
    draw = random.Random(8)
    texts = [" ".join(str(draw.randrange(10 ** 6)) for _ in range(30)) for _ in range(60)]
    docs = table(list(enumerate(texts * 2)), "doc_id long, text string")
    assert sorted(r.text for r in drop(docs).collect()) == sorted(texts)


def test_search_outlives_a_change_of_splits(splits_change, table):
    draw = np.random.default_rng(6)
    rows = [(k, draw.normal(0, 0.2, 6).astype(np.float32).tolist()) for k in range(400)]
    got = vector_search.search(table(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 5)
    assert Counter(tuple(r) for r in got.collect()) == brute_nearest(rows, 5)
