"""Main text and verdicts of pages, and language prediction on texts kept from training."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from equisieve.llm import language, url_trust
from equisieve.llm.main_text import extract_main_text, main_text

PAGE = """<html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><a href="/a">Home</a></nav><div class="cookie-notice">We use cookies, many, many.</div>
<div id="main"><h2>Heading &amp; more</h2>{body}</div>
<div class="sidebar"><p>Read this, and this, and that, and all of it too.</p></div>
<div id="comments"><p>First, as always, I say, this is a long comment, with commas, of a reader.</p></div>
<form><label>Name, please</label></form><footer>&copy; us, all rights, reserved</footer></body></html>"""


def test_only_the_article_is_kept():
    body = "<p>A first  paragraph,\n with commas.<p>Then <b>bold</b>&nbsp;text,<br>a new line.<ul><li>one<li>two</ul>"
    assert main_text(PAGE.format(body=body)) == "Heading & more\nA first paragraph, with commas.\nThen bold text,\na new line.\none\ntwo"


def test_siblings_with_text_belong_to_the_article():
    text = "Long text, with commas, goes on, and on, for a while. " * 3
    page = f"<body><div><p>{text}</p></div><div><p>{text}</p></div><div><a href='/x'>link</a></div></body>"
    assert main_text(page) == f"{text.strip()}\n{text.strip()}"


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>One<p>Two",
        "<head><title>T</title><noscript><img src=x></noscript><p>One<p>Two",
        "<div><p class=notice>Gone<p>One</p><p>Two</p></div>",
        "<ul><li class=share>Gone<li>One<li>Two</ul>",
        "<div><div><p class=notice>Gone</div><p>One<p>Two</div>",
        "<table><tr class=ad><td>Gone<tr><td class=ad>Gone<td>One<td>Two</table>",
        "<div><nav><ul><li>Gone</nav><p>One</p><aside><p>Gone<div>Gone</div></aside><p>Two</div>",
    ],
)
def test_elements_left_out_end_where_html_ends_them(page):
    assert main_text(page) == "One\nTwo"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content with-sidebar'>{text}</div><div class=sidebar><p>Gone</div>",
        "<div class='site has-sidebar'><div class=sidebar>Gone</div><div>{text}</div></div>",
        "<div class='site sidebar-left'><article>{text}</article><div class=related><article><p>Gone</article></div></div>",
        "<div class='layout sidebar'><div>{text}</div><div class=widget>Gone</div></div>",
        "<div>{text}</div><div id=comments><p>Gone, and, so, on, and, on, and, on, and, on, and, on</div>",
        "<article>{text}</article><div id=comments><article class=comment><p>Gone, and, so, on, and, on, and, on</article></div>",
    ],
)
def test_layout_around_the_article_is_no_furniture(page):
    assert main_text(page.format(text="<p>One, two<p>Three, four")) == "One, two\nThree, four"


@pytest.mark.parametrize("before", ["", "<i><div>", "<ul><li>"])
def test_end_tags_that_match_nothing_cost_little(before):
    began = time.process_time()
    assert main_text(before + "<b>x</i>" * 20_000) == "x" * 20_000
    assert time.process_time() - began < 5


def test_odd_pages_have_a_text(spark):
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""
    assert main_text("no markup") == "no markup"
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", None), (1, "u", "<p>x"), (None, None, "y")], "page_id long, text string, html string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "x", "y"]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_hosts_and_paths_of_urls(spark):
    cases = {
        "http://Www.A.com/En/x?y#z": ("www.a.com", "/En/x"), "https://a.com": ("a.com", ""), "http://a.com?q=http://b.com/": ("a.com", ""),
        "x://É.com#/a": ("É.com", ""), "no scheme": ("", ""), "": ("", ""), None: ("", ""), "a\nb://c/d": ("c", "/d"),
    }
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    for row in urls.select("url", url_trust.url_host(F.col("url")).alias("h"), url_trust.url_path(F.col("url")).alias("p")).collect():
        assert (row.h, row.p) == cases[row.url]


def links(*hosts: str) -> str:
    return "".join(f'<a class="x" href="http://{h}/">x</a><a href="/own">y</a>' for h in hosts)


def test_rules_decide_first_and_links_elsewhere(spark):
    rules = [url_trust.UrlRule("allow", "com", "/"), url_trust.UrlRule("block", "bad.com", "/x/"), url_trust.UrlRule("block", "net", "/")]
    pages = spark.createDataFrame(
        [
            (1, "http://good.com/a", links("fine.org", "both.org")), (2, "http://fine.org/a", links("next.org")), (3, "http://next.org/", None),
            (4, "http://evil.net/", ""), (5, "http://farm.org/", links("evil.net")), (6, "http://farm2.org/", links("farm.org")),
            (7, "http://www.bad.com/x/1", ""), (8, "http://notbad.com/x/1", ""), (9, None, None), (None, "http://alone.org/", ""),
        ],
        "page_id long, url string, html string",
    )
    got = {r.page_id: (r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules).collect()}
    assert got == {
        1: ("com/", "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: ("net/", "block"), 5: (None, "block"), 6: (None, "block"),
        7: ("bad.com/x/", "block"), 8: ("com/", "allow"), 9: (None, "allow"), None: (None, "allow"),
    }
    assert url_trust.judge_urls(pages.limit(0), rules).collect() == []


def test_verdicts_do_not_depend_on_the_number_of_other_hosts(spark):
    rules = [url_trust.UrlRule("allow", "com", "/"), url_trust.UrlRule("block", "net", "/")]
    chain = [(i, f"http://h{i}.org/", links(f"h{i - 1}.org" if i else "evil.net")) for i in range(4)]
    others = spark.range(100, 60_000).selectExpr("id", "concat('http://s', id, '.com/')", "''")
    pages = spark.createDataFrame([*chain, (99, "http://evil.net/", "")], "page_id long, url string, html string").union(others)
    got = {r.page_id: r.verdict for r in url_trust.judge_urls(pages, rules).where("page_id < 100").collect()}
    assert got == dict.fromkeys([0, 1, 2, 3, 99], "block")


def test_languages_of_texts_kept_from_training(spark):
    # Invented languages: each has syllables of its own beside common ones.
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "the"], "bb": ["schu", "ver", "lo", "ge"], "cc": ["ção", "que", "mi", "os"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(rng.randint(5, 80))), lang, "x") for i, lang in enumerate(rng.choices(sorted(syllables), k=400))]
    docs = spark.createDataFrame([*rows, (900, None, "aa", ""), (901, "123 !", "bb", ""), (902, "ka lo mi", None, "")], "doc_id long, text string, lang string, score string")
    held_out = language.held_out(F.col("doc_id"))
    model = language.train(docs.where(~held_out), texts_per_language=60, landmarks=40)
    assert model.languages == ("aa", "bb", "cc")
    found = language.with_language(docs, model).withColumn("held_out", language.held_out(F.col("doc_id"))).collect()
    tested = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(tested) > 50 and sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 900} == {900: "und", 901: "und", 902: "aa"}


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.languages == ()
    assert [r.lang_pred for r in language.with_language(docs, model).collect()] == ["und"]


def test_languages_in_many_scripts(spark):
    """Ten invented languages, each with twenty letters of its own script; one has only long texts."""
    firsts = {"latin": 0x61, "greek": 0x3B1, "cyrillic": 0x430, "hebrew": 0x5D0, "arabic": 0x628, "hindi": 0x915, "thai": 0xE01, "korean": 0xAC00, "chinese": 0x4E00, "kana": 0x3042}
    rng = random.Random(8)
    rows = []
    for i in range(1000):
        name = rng.choice(sorted(firsts))
        length = 5000 if name == "thai" else rng.randint(5, 60)
        rows.append((i, " ".join("".join(chr(firsts[name] + rng.randrange(20)) for _ in range(5)) for _ in range(length)), name))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))), texts_per_language=40)
    found = language.with_language(docs.where(language.held_out(F.col("doc_id"))), model).collect()
    assert model.languages == tuple(sorted(firsts))
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) > 100
