"""Page and vector operators on small made-up rows."""

from __future__ import annotations

import hashlib
import io
import random
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from retailflow.llm import articles, near_vectors, urls, web_archive
from retailflow.llm.dom import Page


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "https://A.Example.ORG/es/1?x"), (2, "http://example.org/en/12"), (3, "http://notorg/"), (4, None), (5, "no host"),
        (6, "http://shop.net/casino#a"), (7, "http://shop.net/casinos"), (8, "http://shop.net/free-download"),
        (9, "http://shop.net/free/free"), (10, "http://x.org")], "page_id bigint, url string")
    rules = [urls.UrlRule("allow", "org/"), urls.UrlRule("block", "example.org/es/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).select("page.page_id", "*").collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2][2:] == ("org/", "allow") and found[3][2] is None
    assert found[4][:3] == found[5][:3] == ("", "", None) and found[10][2] is None
    assert [found[i][3] for i in (6, 7, 8, 9)] == ["block", "allow", "block", "allow"]


def test_url_vocabulary():
    terms = urls.automaton(urls.read_terms())
    blocked = ["http://free-bets.example/", "http://cheap.pills.example/a", "https://x.example/Online_Poker?p=1", "http://a.example/sexe/gratuit",
               "http://a.example/%D0%BA%D0%B0%D0%B7%D0%B8%D0%BD%D0%BE", "http://sportwetten24.example/", "http://a.example/nude/webcam"]
    allowed = ["https://www.essex.example/free", "http://a.example/adult-education", "http://a.example/spam-filter", "http://farm.example/free-range",
               "http://alphabet.example/betty", "http://a.example/download/data.csv", "http://a.example/kredit", "http://paris.example/sport",
               "http://a.example/how-to-bet-on-yourself", "http://a.example/serials/crackers", ""]
    assert [url for url in blocked if urls.weigh(url, terms) < urls.LIMIT] == []
    assert [url for url in allowed if urls.weigh(url, terms) >= urls.LIMIT] == []


def test_url_rules_against_plain_search(spark):
    """Empty tables, a column of the result's own name, and every rule tried on every url."""
    sites = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    found = [f"http://{host}{path}" for host in ("org", "example.org", "a.example.org", "anexample.org", "x.com", "com") for path in
             ("", "/", "/es", "/es/a", "/en/12", "/fr/", "/de/b", "/de?x=/de/", "/fr#/")]
    rules = [urls.UrlRule(verdict, site) for site, verdict in sites.items()]
    judged = urls.judge_urls(spark.createDataFrame([(url, "mine") for url in found], "url string, verdict string"), rules, {})

    def longest(url: str) -> str | None:
        host, slash, path = url.split("://")[1].split("?")[0].split("#")[0].partition("/")
        fits = [site for site in sites if f".{host}".endswith("." + site.split("/")[0])
                and (slash + path).startswith(site[site.index("/"):])]
        return max(fits, key=len, default=None)

    rows = {row.page.url: (row.rule, row.verdict, row.page.verdict) for row in judged.collect()}
    assert rows == {url: (longest(url), sites.get(longest(url), "allow"), "mine") for url in found}
    assert urls.judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def test_archive_round_trip(spark):
    big = "made-up page é " * 20
    rows = [(3, "http://a/\n", big), (1, None, big), (2, "u", "small"), (5, "u", "small"), (4, "u", None), (None, "u", big)]
    found = web_archive.archived(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == len(rows)
    kinds = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found}
    digest = lambda text: (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
    assert kinds == {"1": ("response", None, *digest(big)), "3": ("revisit", "1", *digest(big)), "": ("revisit", "1", *digest(big)),
                     "2": ("response", None, *digest("small")), "5": ("response", None, *digest("small")),
                     "4": ("response", None, *digest(""))}


def test_large_zip_directory():
    """More members than the short directory can count force its 64-bit form."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for i in range(65_600):
            archive.writestr(str(i), b"")
        archive.writestr("last", b"content")
    start, length = web_archive.zip_members(pa.BufferReader(data.getvalue()))["last"]
    assert data.getvalue()[start:start + length] == b"content"


def test_articles_on_held_out_pages():
    trees, vocabulary = articles.fit_trees()
    rng = random.Random(1234)
    pages = [articles._compose(rng) for _ in range(150)]
    wanted = ["\n".join(text for _, text, _ in Page(page).blocks if text.startswith("Q ")) for page in pages]
    found = articles.main_texts(pages, trees, vocabulary)
    assert sum(a == b for a, b in zip(wanted, found)) >= 0.85 * len(pages)


def test_article_text_rules(spark):
    html = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>"
            "<article><h1>A  title &amp; more</h1><p>First <b>bold</b>\n text of the story.<br>It goes on for a while.<p>Second part of it.</article>"
            "<footer>&copy; me</footer></body>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<")], "page_id int, html string")
    found = {r.page_id: r.text for r in articles.extract(pages).select("page.page_id", "text").collect()}
    assert found == {1: "A title & more\nFirst bold text of the story. It goes on for a while.\nSecond part of it.", 2: "", 3: "", 4: ""}


def test_articles_without_optional_tags():
    trees, vocabulary = articles.fit_trees()
    story = "<h1>A title</h1><p>First text of the story. It goes on for a while.<p>Second part of it, which is as long."
    wanted = "A title\nFirst text of the story. It goes on for a while.\nSecond part of it, which is as long."
    pages = [f"<html><head><title>t</title><meta charset=utf-8>\n<body><article>{story}</article>",
             f"<head><title>t</title><article>{story}</article>",
             "A bare <b>fragment</b> of text.", "<head><title>t</title>Text right after the title."]
    assert articles.main_texts(pages, trees, vocabulary) == [
        wanted, wanted, "A bare fragment of text.", "Text right after the title."]


def test_short_articles():
    """Hand-written pages whose article has a few words only."""
    trees, vocabulary = articles.fit_trees()
    pages = {
        "<nav><a href=/>Home</a> <a href=/b>Blog</a></nav><main><h1>Closed on Monday</h1><p>The library stays closed.</p></main>"
        "<footer>Contact us</footer>": "Closed on Monday\nThe library stays closed.",
        "<div id=menu><ul><li><a href=a>Start</a></li><li><a href=b>News</a></li></ul></div><div class=content><p>Rain is expected tonight.</p>"
        "</div><div class=sidebar><h3>Popular</h3><ul><li><a href=x>Ten tips for spring</a></li></ul></div>": "Rain is expected tonight.",
        "<header><h2>Daily Paper</h2></header><article><h1>Correction</h1><p>An earlier version gave the wrong date. The fair opens on the third "
        "of May, not on the second. We regret the mistake.</p></article><section class=comments><h3>Comments</h3><p>Thanks for the note, I nearly "
        "missed it!</p></section>": "Correction\nAn earlier version gave the wrong date. The fair opens on the third of May, not on the second. "
                                    "We regret the mistake.",
        "<div class=cookie-banner><p>We use cookies to improve this site.</p></div><div class=post-content><h2>Lost cat</h2><p>Grey, four years "
        "old.</p><p>Call 555 0100.</p></div>": "Lost cat\nGrey, four years old.\nCall 555 0100.",
        "<nav><a href=/>Home</a></nav><article><p>Sold out.</p></article><footer><p>All rights reserved.</p></footer>": "Sold out."}
    assert articles.main_texts([f"<html><body>{page}</body></html>" for page in pages], trees, vocabulary) == list(pages.values())


@pytest.mark.parametrize("width", [22, 24])
def test_vector_links_with_long_keys(spark, width):
    """Pairs right above the threshold are found with the keys of a table of many millions of vectors."""
    rng = np.random.default_rng(4)
    one, other = rng.normal(size=(2, 1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.931 * one + np.sqrt(1 - 0.931 ** 2) * other
    rows = [(i, 0, v.tolist()) for i, v in enumerate(np.concatenate([one, near]))]
    nodes = spark.createDataFrame(rows, "node bigint, label int, vector array<double>")
    found = near_vectors._links(nodes, 64, 2 ** (width + 4) - 1, 0.93)
    assert found.where("a = b + 1500").count() >= 0.99 * 1500


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 32))
    near = base[rng.integers(0, 60, 240)] + rng.normal(size=(240, 32)) * rng.uniform(0.05, 0.45, (240, 1))
    vectors = np.concatenate([base, near, base[:5]]).astype(np.float32)
    labels = [int(i % 3) for i in range(len(vectors))]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [None] * 32, 1)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int"), 0.93)
    found = {r.vec_id: r for r in found.collect()}
    assert len(found) == len(rows) + len(odd) and all(found[i[0]].n_links == 0 and found[i[0]].kept for i in odd)
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    links = (exact @ exact.T >= 0.93) & np.equal.outer(labels, labels)
    wanted = links.sum(axis=1) - 1
    counted = np.array([found[i].n_links for i in range(len(rows))])
    assert wanted.sum() > 100 and (counted <= wanted).all() and counted.sum() >= 0.98 * wanted.sum()
