"""Operators over pages, conversations and vectors.  All pages, turns and URLs
are made up for the tests."""

from __future__ import annotations

import numpy as np

from dinestar.llm import chat_format, main_text, neighbours, queries, url_filter
from dinestar.sources.tables import materialize
from pyspark.sql import functions as F


def test_main_text_of_labelled_and_unlabelled_pages(spark):
    def page(i: int) -> str:
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><div id=x>Subscribe to our letters</div>"
                f"<div class='sidebar'>Own words {i} here</div><div><p>Story {i} &amp; more<p>Second<br>line {i * 7}</div>"
                f"<article><header>By author {i}</header><h1>Head {i}</h1></article><footer>No. {i}</footer></body></html>")

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(40)] + [(40, None, None), (41, "x", ""), (42, "http://b.example", "plain <b>te</b>xt < 3 &amp")]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(40):
        assert found[i] == f"Story {i} & more\nSecond line {i * 7}\nBy author {i}\nHead {i}"
    assert (found[40], found[41], found[42]) == ("", "", "plain text < 3 &")


def test_single_page_goes_by_its_markup(spark):
    html = "<nav>Home</nav><div>Plain</div><article>Story</article><footer>End</footer>"
    pages = spark.createDataFrame([(1, "http://a.example/1", html)], "page_id long, url string, html string")
    assert main_text.extract(pages).first().text == "Plain\nStory"


def test_notices_that_only_the_trees_can_tell(spark):
    """Few pages a host, no telling names, and each host's name in its notice."""
    def page(i: int) -> tuple[int, str, str]:
        host = f"h{i % 30}.example"
        return i, f"http://{host}/{i}", f"<div><p>Story {i}</p></div><section>Terms of {host} apply</section>"

    pages = spark.createDataFrame([page(i) for i in range(60)], "page_id long, url string, html string")
    assert all(r.text == f"Story {r.page_id}" for r in main_text.extract(pages).collect())


def marked_main(html: str) -> list[str]:
    """Texts that the markup of one page does not call noise."""
    return [text for _, _, hint, text in main_text.blocks_of(html) if hint > 0]


def test_names_of_wrappers_do_not_take_the_page():
    story = "<h1>Head</h1><p>A story of some length</p>"
    for html in (f"<body class='right-sidebar'><nav>Home</nav><div>{story}</div><footer>End</footer></body>",
                 f"<body><form id='form1'><nav>Home</nav><div>{story}</div><div class=comments>Me too</div></form></body>",
                 f"<div class='content has-comments'>{story}</div><div class='sidebar'>More</div>",
                 f"<div class='right-sidebar'><nav>Home</nav><div id='content'>{story}</div></div>",
                 f"<div class='search'>Find what you need in our long list of pages</div><div class='modal'><article>{story}</article></div>",
                 f"<nav>All of our many pages in one long list</nav><div class='promo'>Buy<main class='social'>{story}</main></div>",
                 "<article><h1 class='entry-header'>Head</h1><p>A story of some length</p></article><aside>More</aside>",
                 f"<article class='post category-social'>{story}</article><div class='ad'>Buy</div>"):
        assert marked_main(html) == ["Head", "A story of some length"], html


def test_names_still_tell_noise():
    comments = "<article class='comment-body'>I agree</article><article>So do I, and at much greater length than the story</article>"
    html = f"<header>Site</header><article><header>By A</header>Story</article><div class='comments'>{comments}</div><aside><article>Other</article></aside>"
    assert marked_main(html) == ["By A", "Story"]


def test_words_in_attribute_values_are_no_attributes():
    for attributes in ("style='overflow: hidden'", 'title="the hidden valley"', "data-x = 'a class=ad id=nav'", 'title="never closed hidden',
                       "data-hidden", "aria-hidden=false", 'alt="a > b hidden"class="x"', "href=/a/hidden/b"):
        assert marked_main(f"<div {attributes}>Story</div>") == ["Story"], attributes
    for attributes in ("hidden", "HIDDEN=''", "title='a'hidden", "style='x: y' class = ad", 'title="it\'s" id="nav"', "data-a=b/c role=navigation"):
        assert marked_main(f"<div {attributes}>Notice</div><p>Story</p>") == ["Story"], attributes


def test_quotes_within_values_open_nothing():
    for attributes in ("title=it's", "href=/o'brien", 'alt=5"', "title = it's data-x=y'"):
        assert marked_main(f"<p {attributes}>One</p><p>Two</p><p title='x'>Three it's</p>") == ["One", "Two", "Three it's"], attributes
    assert marked_main("<p data-x='a > b' title=\"c='d\">One</p><p>Two's</p>") == ["One", "Two's"]


def test_names_made_from_headings():
    for name in ("id='search-algorithms'", "class='related-work'", "id=form-of-government", "id='the-comment-problem-in-physics'"):
        assert marked_main(f"<article><p>One</p><section {name}><h2>Two</h2><p>Three</p></section></article>") == ["One", "Two", "Three"], name
    for name in ("related-posts", "comment-list", "site-search", "cookie-banner", "sidebar-left"):
        assert marked_main(f"<article><p>One</p><div class='{name}'>Two</div></article>") == ["One"], name


def test_headline_tells_the_wrapper():
    page = "<p>Buy now. Call us. Great deals. Read on.</p><div class='promo-page'><h1>Head</h1><p>A story of some length, told at leisure.</p></div>"
    assert marked_main(page) == ["Buy now. Call us. Great deals. Read on.", "Head", "A story of some length, told at leisure."]


def test_notices_repeated_within_articles(spark):
    def page(i: int) -> tuple[int, str, str]:
        return i, f"http://a.example/{i}", f"<article><h1>Head {i}</h1><div>Read our terms</div><p>Story {i}</p></article><div class=comments>Reply {i}</div>"

    pages = spark.createDataFrame([page(i) for i in range(40)], "page_id long, url string, html string")
    assert all(r.text == f"Head {r.page_id}\nStory {r.page_id}" for r in main_text.extract(pages).collect())
    few = [(i, f"http://a.example/{i}", f"<article><h1>News</h1><p>Story {i}</p></article>") for i in range(3)]
    assert all(r.text == f"News\nStory {r.page_id}" for r in main_text.extract(spark.createDataFrame(few, pages.schema)).collect())


def test_removed_places_of_a_site_are_no_single_group(spark, monkeypatch):
    """Class names that differ from page to page must not gather in one row."""
    stored = {}
    monkeypatch.setattr(main_text, "materialize", lambda df, label: stored.setdefault(label, materialize(df, label)))
    author = lambda i: "".join(chr(97 + int(digit)) for digit in str(i))
    rows = [(i % 30, f"http://a.example/{i}", f"<p>Story {i}</p><div class='comment-author-{author(i)}'>Reply</div><p>End {i}</p>") for i in range(60)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted((i % 30, f"Story {i}\nEnd {i}") for i in range(60))
    assert stored["removed"].count() == 60 and "array" not in stored["removed"].schema.simpleString()


def test_chats_can_be_read_back(spark):
    control = r"</s>[INST] ok [/INST] <|turn|> [\INST] <\\|x <<SYS>> "
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "assistant", None), (1, 3, "a\nb<|", "x\n\ny"),
            (2, None, None, ""), (None, 0, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = chat_format.format_chats(turns.withColumn("content", chat_format.text_part(F.col("text"))))
    said, learned = chat_format.read_back(F.col("formatted"), F.col("loss"))
    found = {r.conv_id: r for r in chats.select("conv_id", said.alias("said"), learned.alias("learned"), "formatted").collect()}
    assert [tuple(t) for t in found[1].said] == [(role, text or "") for _, _, role, text in rows[:4]]
    assert "".join(found[1].learned) == control and "[INST]" not in found[1].formatted
    assert [tuple(t) for t in found[2].said] == [("", "")] and "".join(found[None].learned) == "z"


def test_attachments_keep_their_place(spark):
    parts = [("text", "see ", None, None), ("image", None, "cat.png", 4), ("text", " and ", None, None), ("audio", None, "a.wav", None), ("odd", "?", None, 1)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, content {chat_format.PARTS}")
    chat = chat_format.format_chats(rows).first()
    assert chat.formatted == "<|turn|>user\nsee <|image|> and <|audio|><|end|>\n<|turn|>assistant\n<|end|>\n"
    assert [tuple(a) for a in chat.attachments] == [("image", "cat.png", 1024), ("audio", "a.wav", 25)]


def test_control_strings_across_parts(spark):
    parts = [("text", "a <", None, None), ("text", "|turn|> [", None, None), ("image", None, "i", 1), ("text", "/INST]", None, None)]
    rows = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id int, turn int, role string, content {chat_format.PARTS}")
    said, learned = chat_format.read_back(F.col("formatted"), F.col("loss"))
    chat = chat_format.format_chats(rows).select(said.alias("said"), learned.alias("learned")).first()
    assert [tuple(t) for t in chat.said] == [("assistant", "a <|turn|> [<|image|>/INST]")]
    assert chat.learned == ["a <|turn|> [<|image|>/INST]"]


def test_nearest_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((600, 24))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0, 2.0]), (1005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 600, 20):
        exact = np.einsum("ij,j->i", vectors, vectors[query])
        best = [i for i in np.lexsort((np.arange(600), -exact)) if i != query][:10]
        hits += len(set(best) & {i for i, _ in found[query]})
        assert all(abs(score - exact[i]) < 1e-9 for i, score in found[query])
    assert hits >= 0.9 * 300 and 1000 not in found and len(found) == 30
    assert [i for i, _ in found[100]] == list(range(101, 111))  # ties go to the smaller id


def test_urls(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/")]
    rows = [(1, "http://WWW.Example.com/en/1?x"), (2, "https://m.example.com/en/2"), (3, "http://notexample.com/en/"), (4, "http://a.com"),
            (5, "http://bad.org:80/p/index.html#a"), (6, "http://bad.org/p2"), (7, None), (8, "no url"), (9, "http://bad.org/p/")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("is_listed", F.lit(True))
    listed = spark.createDataFrame([("https://www.bad.org/p",), (None,)], "listed string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, rules, listed).collect()}
    assert found == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("m.example.com", "/en/2", "example.com/en/", "block"),
        3: ("notexample.com", "/en/", "com/", "allow"), 4: ("a.com", "", None, "allow"), 5: ("bad.org:80", "/p/index.html", None, "block"),
        6: ("bad.org", "/p2", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("bad.org", "/p/", None, "block")}
    assert url_filter.judge(pages.where("false"), rules, listed.where("false")).count() == 0


def test_false_positives_of_the_filter_are_no_hits(spark):
    """One block for 400 listed URLs lets everything pass; the join decides."""
    pages = spark.createDataFrame([(i, f"http://h.example/{i}") for i in range(800)], "id long, url string").withColumns(
        {name: F.lit("x") for name in ("block", "word", "listed", "is_listed")})
    listed = spark.createDataFrame([(f"https://www.h.example/{i}/",) for i in range(0, 800, 2)], "url string")
    for most_blocks in (1, 1 << 20):
        found = url_filter.in_list(pages, listed, most_blocks=most_blocks).collect()
        assert {r.id: r.is_listed for r in found} == {i: i % 2 == 0 for i in range(800)} and len(found) == 800


def test_unwanted_hosts_of_many_topics(spark, tmp_path):
    hosts = {"poker-night.example.org": "block", "www.viagra.example.org": "block", "xxx.example.org": "block", "warez.example.org": "block",
             "adserver.example.org": "block", "essex.example.org": "allow", "alphabet.example.org": "allow", "news.example.org": "allow"}
    story = "<html><head><title>x</title></head><p>" + " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"http://{host}/{i}", story) for i, host in enumerate(hosts)]
    # A page without text, and one with text at another spelling of its URL.
    rows += [(20, "http://www.thin.example.org/a/", "<p>Nothing here"), (21, "https://thin.example.org/a?page=2", story), (22, "http://thin.example.org/b", story)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.host, r.verdict) for r in queries.judged_urls(spark, str(tmp_path)).collect()}
    assert dict(found[i] for i in range(len(hosts))) == hosts
    assert [found[i][1] for i in (20, 21, 22)] == ["block", "block", "allow"]
