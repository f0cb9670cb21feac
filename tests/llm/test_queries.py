"""Every query over whole corpus tables against plain Python that works out the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from fleettrace.llm import queries
from tests.llm.test_exact_operators import plain_components, plain_fingerprint


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def rows_of(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def texts_of(tables_dir):
    return {r["doc_id"]: r["text"] or "" for r in rows_of(tables_dir, "documents")}


def checksum(value):
    return zlib.crc32(str(value).encode())


def test_shards(spark, tables_dir):
    texts = texts_of(tables_dir)
    got = queries.shard_documents(spark, tables_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t.encode()) + 8, zlib.crc32(t.encode())) for k, t in texts.items()}
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(texts) and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_nearest_vectors(spark, tables_dir):
    rows = rows_of(tables_dir, "embeddings")
    vector = next(c for c in rows[0] if isinstance(rows[0][c], list))
    usable = [r for r in rows if r[vector] is not None and all(x is not None and np.isfinite(x) for x in r[vector])]
    ids = np.array([r["vec_id"] for r in usable])
    values = np.floor(256 * np.array([r[vector] for r in usable], dtype=np.float64)).astype(np.int64)
    want = set()
    for k in np.flatnonzero(ids % 50 == 0):
        scores = values @ values[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:5]
        want |= {(int(ids[k]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)}
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in queries.nearest_vectors(spark, tables_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_token_counts(spark, tables_dir, tokenizers_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    want = {}
    for k, text in texts_of(tables_dir).items():
        tokens = len(model.encode(text))
        want[k] = (len(text.encode()), tokens, tokens > 4096)
    got = queries.count_document_tokens(spark, tables_dir).collect()
    assert len(got) == len(want) and {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == want


def test_packed_sequences(spark, tables_dir, tokenizers_dir):
    model = tokenizers.Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    texts, pieces, sequences = texts_of(tables_dir), defaultdict(list), defaultdict(list)
    for r in queries.pack_training_sequences(spark, tables_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    tokens = 0
    for k, text in texts.items():
        ids, start = np.array(model.encode(text, add_special_tokens=False).ids + [0], dtype="<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (start, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[start:start + r.length].tobytes())
            start += r.length
        assert start == len(ids)
        tokens += start
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= 1024
    assert tokens > 0.95 * 1024 * (len(sequences) - 8)  # each task may leave one sequence unfilled


@pytest.mark.parametrize("query, fit, modulus, kept_out", [("score_document_quality", "fit_quality", 5, 0),
                                                           ("score_document_toxicity", "fit_toxicity", 4, 2)])
def test_classifiers_never_see_held_out_labels(spark, tables_dir, monkeypatch, query, fit, modulus, kept_out):
    seen, original = [], getattr(queries, fit)
    monkeypatch.setattr(queries, fit, lambda docs, labels: seen.extend(r.doc_id for r in labels.collect()) or original(docs, labels))
    got = getattr(queries, query)(spark, tables_dir).collect()
    labelled = [r["doc_id"] for r in rows_of(tables_dir, "labels")]
    assert Counter(seen) == Counter(k for k in labelled if checksum(k) % modulus != kept_out)
    assert sorted(r.doc_id for r in got) == sorted(texts_of(tables_dir))
    for r in got:
        assert r.held_out == (checksum(r.doc_id) % modulus == kept_out)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_exact_copies(spark, tables_dir):
    texts, groups = texts_of(tables_dir), defaultdict(list)
    for k, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), k))
    want = {k: (min(rows)[1], len(rows), k == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, rows in groups.items() for _, k in rows}
    got = queries.find_exact_copies(spark, tables_dir).collect()
    assert len(got) == len(want) and {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_near_copies(spark, tables_dir):
    prints = {k: plain_fingerprint(text) for k, text in texts_of(tables_dir).items()}
    group, smallest = plain_components(prints.values(), 3), {}
    for k, p in prints.items():
        smallest[group[p]] = min(k, smallest.get(group[p], k))
    got = queries.find_near_copies(spark, tables_dir).collect()
    assert len(got) == len(prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{p:016x}", smallest[group[p]]) for k, p in prints.items()}


def test_mixing_repeats_whole_documents(spark, tables_dir):
    documents = {r["doc_id"]: r for r in rows_of(tables_dir, "documents")}
    got = queries.mix_document_sources(spark, tables_dir).collect()
    assert got and all(documents[r.doc_id]["text"] == r.text and documents[r.doc_id]["source"] == r.source for r in got)
    assert {r["source"] for r in documents.values()} == {r.source for r in got}
    again = queries.mix_document_sources(spark, tables_dir).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in again)


def test_page_texts(spark, tables_dir):
    pages = {r["page_id"]: r for r in rows_of(tables_dir, "pages")}
    got = queries.extract_page_text(spark, tables_dir).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        assert r.url == pages[r.page_id]["url"] and r.n_chars == len(r.text)
        assert r.text == r.text.strip() and not re.search(r"</?(p|div|script|style|article)\b", r.text)
    assert np.mean([r.n_chars > 0 for r in got]) > 0.5
