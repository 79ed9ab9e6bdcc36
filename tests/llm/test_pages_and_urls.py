"""Main text of pages and verdicts on addresses, with odd rows. All pages are made up for the tests."""

from html import unescape
import re
import time

from fleetledger.llm import pages, urls
from fleetledger.llm.queries import HOST_RULES, main_texts

TREE = pages.fitted_tree()


def test_furniture_goes_and_all_of_the_article_stays():
    html = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><div id=cookie-banner><p>We use cookies</p></div><nav><ul><li><a href=/a>A</a></ul></nav>"
            "<div class='ad'>Buy this</div><article><header><h1>Title &amp; more</h1></header><p><b>Un.<br><p>Two\n <i>words</i>&nbsp;here<!-- no -->.<style>p{}</style><p>3 < 4 &lt; 5</p>"
            "<aside>Not this</aside><form><p>Name</p></form><div class=\"x ads\">Nor this</div><blockquote>Quote</blockquote></article>"
            "<section class=comments><p>A reader wrote this long comment about the article above.</p></section><footer>&copy; 2020</footer>")
    assert pages.main_text(html, TREE) == "Title & more\nUn.\nTwo words here.\n3 < 4 < 5\nQuote"


def test_names_of_wrappers_and_open_heads_keep_the_article():
    article = "<article><div class='entry-header'><h1>Title</h1></div><p>Some text.</p></article>"
    for page in (f"<div class='content has-sidebar'>{article}</div>", f"<div class=sidebar-left>{article}<p>Not this</p></div>", f"<head><meta charset=utf-8><title>T</title><body>{article}",
                 f"<head><script>'<div>'</script><title>T</title>{article}", f"<svg viewBox='0 0 1 1'/>{article}", f"{article}<div class=comments><article><p>I liked it</p></article></div>"):
        assert pages.main_text(page, TREE) == "Title\nSome text.", page


def test_text_features_tell_plain_adverts_from_text():
    start, end = "<h1>A title</h1><p>A first paragraph with a few more words than the advert has.</p>", "<p>A second one ends the page, and it isn't short either.</p>"
    long = "A long passage in a plain container belongs to the text, since no advert would go on for so many words."
    for html, middle in (("<div>Buy cheap shoes</div>", []), ("<div><a href=x>Buy cheap shoes</a></div>", []), ("<p><a href=x>The source</a></p>", ["The source"]), ("<p>Yes.</p>", ["Yes."]),
                         (f"<div>{long}</div>", [long]), ("<aside><div>" + "word " * 50 + "</div></aside>", [])):
        assert pages.main_text(f"<div>Sale today</div><article>{start}{html}{end}</article><div>Sale {long}</div>", TREE).split("\n")[2:-1] == middle, html
    assert pages.main_text(f"<div><a>Home</a></div><div>Search</div>{start}<div>Buy cheap shoes</div>{end}<div>Imprint</div>", TREE).count("\n") == 2
    for html in ("One line", "<p>Short.</p>", "<article><div>One line</div></article>"):
        assert pages.main_text(html, TREE)


def used_features(tree):
    return set() if isinstance(tree, float) else {tree[0]} | used_features(tree[2]) | used_features(tree[3])


def test_the_tree_uses_words_links_and_neighbours():
    words, links, first_of_neighbours = 0, 1, 5
    assert {words, links} < used_features(TREE) and max(used_features(TREE)) >= first_of_neighbours


def test_time_grows_with_the_page_and_not_faster():
    for page in ("<a " * 40_000, "<div>" * 30_000 + "<b>" * 30_000, "<a \"" * 40_000, "<!" * 40_000, "<p class='" * 40_000, "</b>" * 40_000 + "<i>x" * 40_000):
        start = time.process_time()
        pages.main_text(page, TREE)
        assert time.process_time() - start < 2, page[:20]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<article>" + "<p>x" * 5000), (5, "u", "<div>" * 3000), (6, "u", "<article><p>a</article>")]
    got = {r.page_id: r for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")).collect()}
    assert [got[i].n_chars for i in range(1, 7)] == [0, 0, got[3].n_chars, 9999, 0, 1] and got[1].url is None


def test_articles_of_the_pages_table(spark, sf001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in main_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*)</article>", html[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"</?b>|<br>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b)


def test_rules_and_words(spark):
    cases = {"https://WWW.Example.org/es/1?q": ("www.example.org", "/es/1", "example.org/es/", "block"), "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"),
             "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"), "http://x.com/fr/casino": ("x.com", "/fr/casino", "com/fr/", "allow"),
             "http://big-casino.net": ("big-casino.net", "", None, "block"), "http://casinos.net#casino": ("casinos.net", "", None, "allow"), "http://cheap.net/x": ("cheap.net", "/x", None, "allow"),
             "http://cheap-pills.net/x": ("cheap-pills.net", "/x", None, "block"), "http://cheap-cheap.net/": ("cheap-cheap.net", "/", None, "allow"), "http://notorg/": ("notorg", "/", None, "allow"),
             "mailto:casino": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "x://a://b/c": ("a:", "//b/c", None, "allow")}
    df = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").selectExpr("*", "'old' as host", "2 as key")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(df, HOST_RULES).collect()}
    assert got == cases
    assert urls.judge(df.limit(0), {}).count() == 0
