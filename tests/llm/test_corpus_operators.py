"""Mixing, sharding, language identification, page extraction and the pipeline of all."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from billwise.llm import language, mixing, sharding, web_text
from billwise.llm.text import read_table

from made_up_texts import prose


def plain_targets(sizes: list[float]) -> list[float]:
    """Hand out the whole budget by weight, cap, and share the excess again until none is left."""
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    rest = 1.5 * sum(sizes)
    while free:
        level = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * level >= 2 * sizes[i]}
        for i in full or free:
            targets[i] = 2 * sizes[i] if full else weights[i] * level
        rest -= sum(targets[i] for i in full)
        free -= full or free
    return targets


def test_targets_match_repeated_sharing(spark):
    draw = random.Random(1)
    for _ in range(4):
        sizes = [draw.choice([0, 1, 10, 100, 1000]) * draw.randint(1, 9) for _ in range(9)]
        names = [f"s{i}" for i in range(8)] + [None]
        table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert [found[n] for n in names] == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_with_split_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 20)
    rows = [(i, prose(i, 5 + i % 40), "big" if i % 3 else f"s{i % 4}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix_sources(docs).collect()
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 45
    assert all(r.taken <= 2 * r.size for r in first)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    copies = {r.doc_id: r.copies for r in first}
    mixed = Counter(r.doc_id for r in mixing.materialize_mix(docs).collect())
    assert mixed == {i: n for i, n in copies.items() if n}


def test_mix_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    assert mixing.mix_sources(docs).count() == len(odd_rows)
    assert mixing.materialize_mix(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_few_slots_move():
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:9], 10_007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * 10_007
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10_000)


def test_shards_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows).withColumn("shard", F.lit("old"))
    rows = sharding.assign_shards(docs, shards=5).collect()
    assert len(rows) == len(odd_rows) and {r.shard for r in rows} <= set(range(5))
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    judged = language.identify_languages(docs).filter("held_out and lang is not null")
    right, total, rejected = judged.agg(
        F.count_if(F.col("language.lang") == F.col("lang")), F.count(F.lit(1)),
        F.count_if("language.rejected")).first()
    assert total > 100 and right >= 0.97 * total and rejected <= 0.01 * total


@pytest.mark.parametrize("left_out", ["de", "fr"])
def test_texts_of_an_unlearned_language_are_rejected(spark, data_dir, left_out):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").filter("lang is not null")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.fit(docs.filter(~held_out & (F.col("lang") != left_out)))
    judged = docs.filter(held_out | (F.col("lang") == left_out)).select(
        (F.col("lang") == left_out).alias("foreign"), model.judge(F.col("text")).alias("found"))
    share = {r.foreign: r.rejected for r in judged.groupBy("foreign").agg(
        F.avg(F.col("found.rejected").cast("int")).alias("rejected")).collect()}
    assert share[True] >= 0.9 and share[False] <= 0.01, share


def test_languages_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows + [(70, "123 !?")]).withColumn("language", F.lit("old"))
    found = {r.doc_id: r.language for r in language.identify_languages(docs).collect()}
    assert found[7].lang == "en" and 0 <= found[7].score <= 1
    assert all(found[i].lang == "und" and found[i].rejected for i in (1, 2, 3, 8, 70))
    assert language.identify_languages(docs.limit(0)).count() == 0


# A made-up page with what surrounds an article on most sites.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style>
<script>var t="</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a>Home</a><li>About</ul></nav><div class="cookie-notice">We use cookies</div>
<!-- <p>hidden</p> --><{tag} class="story"><h1>{title}</h1><p><b>{one}<br><p>{two} &amp;
 more<form><input>Sign up</form><div class="ad">Buy</div><ul><li>{title}<li>b</ul></{tag}>
<div id="comments"><p>{two} first!</p></div><aside>More</aside><footer>&copy; all</footer>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_of_pages(spark, tag):
    rows = [(i, f"https://host.example/{i}", PAGE.format(
        tag=tag, title=f"Title {i}", one=prose(i, 20), two=prose(i + 50, 30))) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in web_text.extract_text(pages).collect()}
    assert found == {i: f"Title {i}\n{prose(i, 20)}\n{prose(i + 50, 30)} & more\nTitle {i}\nb"
                     for i in range(6)}


@pytest.mark.parametrize("count", [1, 2, 6])
def test_title_and_lead_beside_the_body_stay(count):
    pages = [f"<body><div class=post><h1>Title {i}</h1><div class=lead>{prose(i, 9)}</div>"
             f"<div class=entry><p>{prose(i + 50, 90)}</div></div>" for i in range(count)]
    found = web_text.induce(pages)
    assert [web_text.extract(p, found.slot, frozenset(found.template)) for p in pages] == [
        f"Title {i}\n{prose(i, 9)}\n{prose(i + 50, 90)}" for i in range(count)]


def test_only_text_equal_to_the_template_is_removed():
    page = "<body><div class=top>{}</div><div class=post><h2>{}</h2><p>{}</div>".format
    found = web_text.induce([page("Our site", "Summary", prose(i, 30)) for i in range(8)])
    read = lambda html: web_text.extract(html, found.slot, frozenset(found.template))
    assert read(page("Our site", "Summary", "words")) == "words"
    assert read(page("Our site", "What was found", "words")) == "What was found\nwords"
    assert read(page("A lead", "Summary", "words")) == "A lead\nwords"


SITES = {
    # Made-up sites; {0} is the title, {1} the text, {2} differs from page to page.
    "layout names": """<div class="site no-sidebar has-menu"><nav>Home</nav><article><h1>{0}</h1>
        <p>{1}</p></article></div>""",
    "site builder": """<header>Site</header><div class="elementor-widget"><h1>{0}</h1></div>
        <div class="elementor-widget elementor-widget-text"><p>{1}</p></div><footer>{2}</footer>""",
    "article in a marked box": """<div class="widget"><main class="x"><h1>{0}</h1><p>{1}</p></main>
        </div><div class="sidebar">{2} recent posts</div>""",
    "headline in a header": """<header>Site</header><article><header class="entry-header">
        <h1>{0}</h1></header><p>{1}</p><div class="social">Share {2}</div></article>""",
    "repeated text within": """<article><h1>{0}</h1><p>Get our app today</p><p>{1}</p></article>""",
    "articles as comments": """<article class="comments-open"><h1>{0}</h1><p>{1}</p></article>
        <section id="comments"><article><p>I agree {2} """ + "and more " * 300,
    "plain": """<div id="menu">{2} menu</div><div class="post"><h1>{0}</h1><p>{1}</p></div>
        <div class="ad">{2} offers</div><div>All rights reserved</div>""",
}


def test_main_text_of_made_up_sites(spark):
    rows, expected = [], {}
    for s, (name, page) in enumerate(SITES.items()):
        for i in range(5):
            title, text = f"Title {i}", prose(10 * s + i, 40)
            expected[name, i] = f"{title}\n{text}"
            html = f"<html><body>{page.format(title, text, prose(i + 900, 3))}"
            rows.append((name, i, f"http://site{s}.test/{i}", html))
    pages = spark.createDataFrame(rows, "site string, page int, url string, html string")
    assert {(r.site, r.page): r.text for r in web_text.extract_text(pages).collect()} == expected


def test_copies_of_an_article_are_no_template():
    pages = [f"<article><h1>Same</h1><p>{prose(1, 60)}</p><p>seen {i}</p>" for i in range(6)]
    found = web_text.induce(pages)
    assert web_text.extract(pages[2], *found[:1], frozenset(found.template), found.most) == (
        f"Same\n{prose(1, 60)}\nseen 2")


def test_an_advert_beside_an_empty_article_is_no_text():
    page = "<div class=ad>Buy this</div><article></article>"
    found = web_text.induce([page])
    assert web_text.extract(page, found.slot, frozenset(found.template), found.most) == ""


def test_main_text_of_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, None, "plain &lt;text&gt;  here"),
            (4, "http://b", "<article>a < b<p>c</article"), (5, "http://b", "<!-- open"),
            (6, "http://c", "<div>" * 3000 + "deep" + "</div>" * 3000), (6, "http://c", "<p>x"),
            (7, "http://d", "<main><p>" + "word " * 50_000 + "</main>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [(r.page_id, r.text) for r in web_text.extract_text(
        pages.withColumn("text", F.lit("old"))).collect()]
    assert sorted(found) == [(1, ""), (2, ""), (3, "plain <text> here"), (4, "a < b\nc"), (5, ""),
                             (6, "deep"), (6, "x"), (7, ("word " * 50_000).strip())]
    assert web_text.extract_text(pages.limit(0)).count() == 0


def test_pipeline_over_the_documents_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents")
    result = corpus_pipeline.run(spark, root)
    assert set(docs.columns) < set(result.columns) and result.count() > 0
    assert result.join(docs, docs.columns, "left_anti").count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, documents, odd_rows, data_dir):
    docs = documents(odd_rows)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, f"{data_dir}/sf0.001")
        assert 0 < result.count() and set(docs.columns) <= set(result.columns), name
        assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0, name
