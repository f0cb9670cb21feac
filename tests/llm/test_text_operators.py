"""Classifiers by held-out accuracy, source mixing by its law, page text on made-up pages, and the pipeline."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleettrace.llm import crf, html_text, mixing, quality, toxicity
from fleettrace.llm.labels import sample_by_label

WORDS = "the river runs past old mills and quiet fields where people walk in summer rain then go home".split()


def made_up_texts(seed, n):
    """Made-up texts: plain prose, shouting and word salad; some hold an insult invented for the test."""
    draw = random.Random(seed)
    for _ in range(n):
        lines = [" ".join(draw.choice(WORDS) for _ in range(draw.randint(4, 25))).capitalize() + "." for _ in range(draw.randint(1, 5))]
        good, toxic = draw.random() < 0.7, draw.random() < 0.3
        if toxic:
            k = draw.randrange(len(lines))
            lines[k] = lines[k][:-1] + f" zorg{draw.choice('abcdefgh')}{draw.choice('mnop')} blarf."
        if not good:
            lines = draw.choice([[x.upper() + "!!! $$$ !!!" for x in lines], [(x.split()[0] + " ") * 20 for x in lines]])
        text = "\n".join(lines)
        yield text, int(good), int("zorg" in text.lower())  # word salad may have lost the insult


def test_marginals_match_enumeration():
    draw = np.random.default_rng(0)
    scores, moves = draw.normal(0, 1, 9), draw.normal(0, 1, (2, 2))
    lengths = np.array([4, 0, 1, 4])
    got, pairs = crf.marginals(scores, lengths, moves, with_pairs=True)
    want, want_pairs, start = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, one, moved = 0.0, np.zeros(n), np.zeros((2, 2))
        for code in range(2 ** n):
            labels = [code >> k & 1 for k in range(n)]
            w = math.exp(sum(scores[start + k] for k in range(n) if labels[k]) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            total += w
            one += w * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                moved[a, b] += w
        want += list(one / total)
        want_pairs += moved / total
        start += n
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs)


def test_one_endless_line_takes_no_longer_than_many_lines():
    scores = np.random.default_rng(1).normal(0, 3, 1_000_000)
    moves = np.array([[0.5, -1.0], [-1.0, 0.5]])
    start = time.process_time()
    whole, _ = crf.marginals(scores, np.array([len(scores)]), moves)
    assert time.process_time() - start < 5
    # Far from the cut, a part on its own gives the same.
    part, _ = crf.marginals(scores[500_000:500_400], np.array([400]), moves)
    assert np.allclose(whole[500_100:500_300], part[100:300])


def test_chains_are_alike_in_parts_of_any_size(monkeypatch):
    draw = np.random.default_rng(2)
    lengths = draw.integers(0, 30, 50)
    scores, moves = draw.normal(0, 3, lengths.sum()), draw.normal(0, 1, (2, 2))
    want, want_pairs = crf.marginals(scores, lengths, moves, with_pairs=True)
    monkeypatch.setattr(crf, "ITEMS_AT_ONCE", 17)
    got, pairs = crf.marginals(scores, lengths, moves, with_pairs=True)
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs)


def test_a_rare_label_is_sampled_first(table):
    docs = table([(k, f"text {k}") for k in range(100)], "doc_id long, text string")
    labels = table([(k, int(k < 12)) for k in range(100)] + [(5, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    for rows, ones, zeros in ((20, 5, 15), (40, 10, 30), (500, 12, 88)):
        found = sample_by_label(docs, labels, "toxic", rows).collect()
        assert Counter(r.label for r in found) == {1: ones, 0: zeros}
        assert math.isclose(sum(r.weight for r in found), 100) and all(r.text == f"text {r.id}" for r in found)


def test_quality_and_toxicity_hold_on_unseen_texts(table):
    rows = [(k, *r) for k, r in enumerate(made_up_texts(1, 900))]
    docs = table([(k, text) for k, text, _, _ in rows], "doc_id long, text string")
    labels = table([(k, good, bad) for k, _, good, bad in rows if k < 600], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.score >= 0.3 for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    unseen = rows[600:]
    assert np.mean([good[k] == g for k, _, g, _ in unseen]) > 0.97
    assert np.mean([(found[k].score >= 0.3) == t for k, _, _, t in unseen]) > 0.97
    spans = [(text[s.start:s.end].lower(), bad) for k, text, _, bad in unseen for s in found[k].spans]
    assert np.mean([("zorg" in w or "blarf" in w) and bad for w, bad in spans]) > 0.95


def test_classifiers_score_odd_documents(crowded, no_documents, table):
    labels = table([(3, 1, 0), (3, 0, 0), (5, 0, 1), (6, None, None), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    none = labels.where("false")
    for marks in (labels, none):
        for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
            rows = score(crowded, fit(crowded, marks)).collect()
            assert len(rows) == crowded.count() and all(0 <= r.score <= 1 for r in rows)
            assert score(no_documents, fit(no_documents, marks)).count() == 0


def test_poisson_steps_follow_the_distribution(spark):
    rates = (0.01, 1.0, 7.5, 900.0, 1e6)
    rows = {r.rate: r for r in mixing.with_steps(spark.createDataFrame([(str(k), r) for k, r in enumerate(rates)], "source string, rate double")).collect()}
    for rate in rates:
        least, total = rows[rate].least, 0.0
        assert (least == 0) == (rate < 200)
        for k, got in enumerate(rows[rate].steps, least):
            total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
            assert math.isclose(got, total, rel_tol=1e-7, abs_tol=1e-12)
        assert rows[rate].steps[-1] > 1 - 1e-7


def test_many_tasks_make_the_copies_of_a_document_at_a_large_rate(table):
    docs = table([(k, "big " * 500_000 if k == 0 else "tiny", "big" if k == 0 else "small") for k in range(3)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1})
    made = [tuple(r) for r in mixed.where("source = 'small'").groupBy("doc_id").agg(F.count("*"), F.countDistinct("copy"), F.max("copy")).collect()]
    for _, n, different, last in made:  # a mean of about 100,000 copies, of standard deviation 316
        assert n == different == last and abs(n - 100_000) < 2_500
    assert len(made) == 2
    tasks = mixing.repeated(docs.where("doc_id = 1").withColumn("n", F.lit(20_500).cast("long")), "n", "copy").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in tasks) == 20_500 and max(r[1] for r in tasks) < 12_000


def test_sources_reach_their_weights(table):
    docs = table([(k, f"text number {k:05d}", "big" if k % 10 else "small", "kept") for k in range(20_000)],
                 "doc_id long, text string, source string, copy string")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    rows = mixed.collect()
    count = Counter(r.source for r in rows)
    assert abs(count["big"] / len(rows) - 0.5) < 0.02 and abs(len(rows) / 20_000 - 1) < 0.03
    copies = Counter(r.doc_id for r in rows)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in [[r.copy for r in rows if r.doc_id == k] for k in list(copies)[:50]])
    # The number of copies of a document of the small source is Poisson with mean 5.
    small = [copies[k] for k in range(0, 20_000, 10)]
    assert abs(np.mean(small) - 5) < 0.25 and abs(np.var(small) - 5) < 0.8
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.mix_sources(docs, {"big": 1, "small": 1}).collect()))
    order = [r.doc_id for r in rows[:2000]]
    assert order != sorted(order)


def test_mixing_odd_documents(crowded, no_documents):
    mixed = mixing.mix_sources(crowded, temperature=0.0)
    assert set(mixed.columns) == set(crowded.columns)
    assert {r.source for r in mixing.mix_sources(crowded, {None: 1.0}).collect()} <= {None}
    assert mixing.mix_sources(crowded, {"absent": 1.0}).count() == 0
    assert mixing.mix_sources(no_documents).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style><script>var a = "<p>no";</script></head><body>
<header class="site-header">No banner</header><nav><ul><li><a href=/>No menu</a></li><li><a href=/b>No more</a></li></ul></nav>
<div class="cookie-notice">No cookies, please accept this long notice about how the site keeps them.</div>
<div id="main-column"><article><header><h1>Old &amp; new   mills</h1></header><p>The river runs <b>past</b> the old mills,
and people walk there in summer.<br>They go home when it rains.</p><div class=ad>No advert</div><p>Short.</p>
<form><label>No form</label><input></form><p>Fields lie quiet on the far side of the river, as they did
long ago.<p>Unclosed end</article><section class="comments"><p>No reader comment, long as it may be, belongs to the article text.</p></section></div>
<aside><p>No sidebar</p></aside><footer>No footer &copy;</footer>"""


def test_article_text_without_the_rest():
    assert html_text.main_text(PAGE) == (
        "Old & new mills The river runs past the old mills, and people walk there in summer. They go home when it rains. "
        "Short. Fields lie quiet on the far side of the river, as they did long ago. Unclosed end")


def test_pages_without_an_article_element():
    body = "".join(f"<p>Paragraph {k} is long enough to be the content of a page.</p>" for k in range(8))
    links = "".join(f"<a href=/{k}>{k}</a> " for k in range(30))
    text = html_text.main_text(f"<body><div>{links}</div><div class=content>{body}</div><div>{links}</div></body>")
    assert text.startswith("Paragraph 0") and text.endswith("content of a page.") and "Paragraph 7" in text


def test_text_in_sections_beside_the_longest_one():
    body = "".join(f"<p>Paragraph {k} is long enough to be the content of a page.</p>" for k in range(30))
    menu = "<div><ul>" + "".join(f"<li><a href=/{k}>Menu {k}</a></li>" for k in range(30)) + "</ul></div>"
    items = "".join(f"<li>Item {k}</li>" for k in range(40))
    cells = "".join(f"<tr><td><a href=/{k}>Mill {k}</a></td><td>built in {1700 + k}</td></tr>" for k in range(20))
    text = html_text.main_text(
        f"<body>{menu}<div><div><p>The introduction stands in a part of its own, before all others.</p></div>{menu}<div>{body}</div>"
        f"<div><ul>{items}</ul></div><div><table>{cells}</table></div><div><p>The closing part ends the page with one more sentence.</p></div></div>{menu}</body>")
    assert text.startswith("The introduction") and text.endswith("one more sentence.") and "Menu" not in text
    assert all(f"Paragraph {k} " in text for k in range(30)) and all(f"Item {k} " in text for k in range(40))
    assert all(f"Mill {k} built in {1700 + k}" in text for k in range(20))


@pytest.mark.parametrize("name", ["post has-sidebar", "content with-sidebar", "elementor-widget elementor-widget-text-editor", "widget"])
def test_names_do_not_hide_the_article(name):
    body = "".join(f"<p>Paragraph {k} is long enough to be the content of a page.</p>" for k in range(8))
    aside = "<div class='sidebar'><p>No sidebar, however long its only sentence may be.</p></div><div class='cookie-notice'>No cookies</div>"
    text = html_text.main_text(f"<body><div class='{name}'>{body}</div>{aside}</body>")
    assert text.startswith("Paragraph 0") and text.endswith("Paragraph 7 is long enough to be the content of a page.")
    parts = "".join(f"<div class='elementor-widget'><p>Part {k} of the article is in a box of its own.</p></div>" for k in range(6))
    assert all(f"Part {k} " in html_text.main_text(f"<body><div>{parts}</div>{aside}</body>") for k in range(6))


def test_long_comments_are_not_the_article():
    comments = "<p>No reader comment, long as it may be, belongs to the article text.</p>" * 20
    text = html_text.main_text(f"<body><div><p>A short article of one sentence, no more.</p></div><div class=comments>{comments}</div></body>")
    assert text == "A short article of one sentence, no more."


BROKEN = {"open spans": "<span>" * 90_000 + "</b>" * 90_000, "spans in a part": "<b><div>" + "<span>" * 70_000 + "</b>" * 70_000,
          "nested adverts": "<div class=ad>" * 70_000, "many adverts": "<article>x</article>" + "<div class=ad>y</div>" * 45_000,
          "open tags": "<p" * 500_000, "open comments": "<!--" * 250_000, "open comments with ends of tags": "<!-- > " * 140_000}


@pytest.mark.parametrize("name", BROKEN)
def test_broken_pages_take_no_longer_than_others(name):
    start = time.process_time()
    html_text.main_text(BROKEN[name])
    assert time.process_time() - start < 15  # on a slow machine; time that grew with the square would be minutes


def test_an_introduction_stays_beside_comments_that_are_articles():
    # A made-up blog page whose post is no article element, while its comments are.
    post = "<p>" + "A long sentence of the post that is only text. " * 6 + "</p>"
    comments = "".join(f"<article><p>Reader {k} says something rather short here.</p></article>" for k in range(3))
    text = html_text.main_text(f"<body><div class=intro><p>The introduction is one sentence.</p></div><div class=post>{post * 8}</div>"
                               f"<div id=comments>{comments}</div></body>")
    assert text.startswith("The introduction is one sentence. A long sentence") and "Reader" not in text


@pytest.mark.parametrize("name", ["class=header", "id=header", "class='site-header top'", "class=header-wrap"])
def test_headers_of_pages_go_and_those_of_posts_stay(name):
    body = "<p>" + "A long sentence of the post that is only text. " * 6 + "</p>"
    text = html_text.main_text(f"<body><div {name}><p>The Daily Example, founded long ago</p></div>"
                               f"<div class=post><div class=header><h1>Title of the post</h1></div>{body * 5}</div></body>")
    assert text.startswith("Title of the post A long sentence")


@pytest.mark.parametrize("html", ["", "<", "plain text", "<p>", "<p" * 500, "<div>" * 3000 + "deep", "</p></body>x", "<!-- open", "&#xffffff; &bad;"])
def test_broken_pages_do_not_fail(html):
    assert isinstance(html_text.main_text(html), str)


def test_odd_pages(table):
    pages = table([(1, "u", None), (1, None, ""), (None, "u", PAGE), (2, "u", PAGE), (2, "u", PAGE)], "page_id long, url string, html string")
    rows = html_text.extract_text(pages).collect()
    assert len(rows) == 5 and all(r.n_chars == len(r.text) for r in rows)
    assert sum(r.text == "" for r in rows) == 2


def test_stages_keep_the_columns_and_take_effect(spark, table, scratch, crowded):
    texts = [text for text, _, _ in made_up_texts(3, 200)]
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate([*texts, *texts[:20], None, ""])]
    table(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    table([(k, g, 0) for k, (_, g, _) in enumerate(made_up_texts(3, 200))], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    counts = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns, name
        after.write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        counts.append(docs.count())
    assert len(rows) > counts[0] > counts[1] >= counts[2] > 0
    assert corpus_pipeline.run(spark, scratch).count() > 0
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, crowded, scratch).count()
