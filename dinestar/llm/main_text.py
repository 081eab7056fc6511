"""Main text of web pages, found with a style tree per site.

Each page's HTML is parsed once into blocks of text, each with its place in the
page: the labels of the elements around it (:func:`blocks_of`).  Merging the
pages of a host by place gives the site's style tree.  Of every place it tells

* how varied the texts are: navigation, notices and footers say the same on
  many pages, articles do not;
* how varied the presentation is: the sequences of elements around the block.

Both are measured as entropies (:func:`importances`), in the host's own tree and
in one of all hosts together, since a host with few pages repeats little.  What
the markup itself says (``<nav>``, ``class="sidebar"``) counts too, except where it
would take a page's main text away.  Blocks at places of low importance are removed
from each page; the rest is its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from dinestar.sources.tables import materialize

#: A block stays if its place is at least so important.
LEAST_IMPORTANCE = 0.5
#: Weight of what the markup says; that of the trees is 1.  Below 1, so that a
#: notice which a site's pages repeat is removed from articles too.
MARKUP_WEIGHT = 0.85
#: More variety than this counts no more: comments and advertisements vary as much
#: as articles do, so variety alone makes no main text of them.
MOST_VARIED = 0.9
#: How much each further style of a place shifts weight from texts to styles.
DAMPING = 0.9

#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button", "title",
       "head", "canvas", "audio", "video", "math"}
#: Elements that do not interrupt a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "meter", "nobr", "output", "progress", "q", "rp", "rt", "ruby", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
BOUNDS = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body"}
#: What markup says: names of elements, roles, classes and ids.
NOISE = {"nav", "navbar", "navigation", "menu", "header", "masthead", "banner", "footer", "contentinfo", "aside", "sidebar",
         "complementary", "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "notice",
         "notices", "cookie", "cookies", "consent", "popup", "modal", "dialog", "form", "search", "newsletter", "subscribe",
         "comment", "comments", "respond", "disqus", "share", "sharing", "social", "related", "breadcrumb", "breadcrumbs",
         "toolbar", "pagination", "skip"}
#: Words that names of noise are put together with.  A name with mostly other words,
#: such as an id made from a heading, tells nothing: ``search-algorithms``.
STRUCTURE = {"area", "author", "bar", "block", "body", "bottom", "box", "button", "container", "content", "entry", "global",
             "group", "icon", "inner", "item", "items", "left", "link", "links", "list", "main", "meta", "outer", "page", "panel",
             "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "widget", "wrap", "wrapper"}
MAIN = {"article", "main", "content", "post", "entry", "story"}
#: First words of names that tell what stands beside the text: ``has-sidebar``.
BESIDE = {"has", "no", "with", "without"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An element named like noise is a wrapper of the page if it holds more than half of
#: the text, and the page's headline or all text but this share.
OUTSIDE_WRAPPER = 0.05

#: A quote opens a value only right after ``=``; one that is never closed is no quote.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?)*+)>""", re.S)
#: One attribute with its whole value; a quote left open goes on to the end.
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s"'>][^\s>]*)))?""")
_SPACE = re.compile(r"\s+")


class _Element(NamedTuple):
    parent: int
    kind: str  # "main" and "article" also by role, else the tag
    says: str  # "part" of the page beside its text, "noise" by name, "header", "main" or nothing


def _name_says(tag: str, name: str) -> str:
    """What a class or id says: "noise", "partly" if that is one word of several,
    "header", "main" or nothing."""
    words = [word for word in re.split(r"[^a-z]+", name) if word]
    noise = NOISE.intersection(words)
    if not words or words[0] in BESIDE:
        return ""
    if noise == {"header"}:  # that of an entry belongs to it; "main-header" is the site's
        return "main" if (MAIN - {"main"}).intersection(words) else "" if tag in HEADINGS else "header"
    if noise and 2 * sum(word in NOISE or word in STRUCTURE for word in words) > len(words) or name == "hidden":
        return "partly" if len(words) > 1 else "noise"
    return "" if MAIN.isdisjoint(words) else "main"


def _label(tag: str, attributes: str) -> tuple[str, str, str]:
    """An element's label in the style tree, its kind and what its markup says
    (see :class:`_Element`)."""
    names, roles, hidden = [], [], []
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name == "hidden":
            hidden = [name]
        elif name in ("class", "id", "role"):
            (roles if name == "role" else names).extend("".join(values).lower().split())
    label = ".".join([tag, *sorted(re.sub(r"\d+", "9", name) for name in names + roles + hidden)])
    kinds, said = {tag, *roles}, {_name_says(tag, name) for name in names}
    kind = "main" if "main" in kinds else "article" if "article" in kinds else tag
    if tag in ("html", "body"):  # their names describe the whole page
        says = ""
    elif hidden or kinds & NOISE - {"form", "header"}:
        says = "part"
    elif kind == "main":
        says = "main"
    elif tag == "form" or "noise" in said or "partly" in said and "main" not in said:
        says = "noise"
    elif kind == "article" or "main" in said:
        says = "main"
    else:
        says = "header" if tag == "header" or "header" in said else ""
    return label, kind, says


def _hints(elements: list[_Element]) -> list[float]:
    """What the markup says of each element's text: 1 for main text, 0.5 for
    nothing, less for noise.

    Noise wins over main text around it, but an article may have a header.  Main
    elements and articles in an element that is only named like noise are main text
    (0), though not articles after the page's first (-1): these are comments and
    related ones.  Nothing is in navigation and the like (-2)."""
    hints, articles = [0.5], False
    for parent, kind, says in elements[1:]:
        hint = hints[parent]
        if says == "part":
            hint = -2.0
        elif says == "main" and (hint > 0 or hint == 0 and kind == "article" or hint > -2 and kind == "main"):
            hint = 1.0
        elif hint > 0 and says == "noise" or hint == 0.5 and says == "header":
            hint = -1.0 if articles else 0.0
        hints.append(hint)
        articles |= kind == "article" and hint == 1
    return hints


def _judge(elements: list[_Element], sizes: list[int]) -> list[float]:
    """The :func:`_hints` of elements with so much text of their own, where the
    names of wrappers around the whole page's text say nothing."""
    hints, whole = _hints(elements), sizes.copy()
    for i in range(len(elements) - 1, 0, -1):
        whole[elements[i].parent] += whole[i]
    for i, (parent, kind, says) in enumerate(elements):
        if says in ("noise", "header") and kind != "header" and hints[i] <= 0 and 2 * whole[i] > whole[0]:
            end = next((j for j in range(i + 1, len(elements)) if elements[j].parent < i), len(elements))
            outside = [j for j in (*range(i), *range(end, len(elements))) if sizes[j] and hints[j] > 0]
            headline = next((j for j, element in enumerate(elements) if element.kind == "h1"), -1)
            little = sum(sizes[j] for j in outside) <= OUTSIDE_WRAPPER * whole[0]
            if all(hints[j] < 1 for j in outside) and (little or i < headline < end):
                elements[i] = _Element(parent, kind, "")
                hints = _hints(elements)
    return hints


def blocks_of(html: str) -> list[tuple[str, str, float, str]]:
    """The page's blocks of text in order: place, labels around it, what the
    markup says (0 for noise, 1 for main text, 0.5 for nothing), and the text, its
    white space made single spaces."""
    blocks: list[tuple[str, int, str]] = []
    elements, sizes = [_Element(0, "", "")], [0]
    open_elements: list[tuple[str, str, int]] = [("", "", 0)]
    children: dict[str, list[str]] = {}
    text: list[str] = []

    def end_block() -> None:
        if text:
            joined = _SPACE.sub(" ", unescape("".join(text))).strip()
            text.clear()
            if joined:
                _, place, element = open_elements[-1]
                blocks.append((place, element, joined))
                sizes[element] += len(joined)

    at = 0
    while found := _TOKEN.search(html, at):
        if found.start() > at:
            text.append(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>" if tag != "head" else r"</head\s*>|(?=<body)", re.I).search(html, at)
                at = end.end() if end else at if tag == "head" else len(html)
            continue
        if tag in INLINE:
            continue
        if tag in ("br", "input"):
            text.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag), 0)
            if depth:
                del open_elements[depth:]
            continue
        if open_elements[-1][0] == "p":
            open_elements.pop()
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i][0] in CLOSES.get(tag, ()):
                del open_elements[i:]
                break
            if open_elements[i][0] in BOUNDS:
                break
        label, kind, says = _label(tag, attributes)
        _, place, parent = open_elements[-1]
        siblings = children.setdefault(place, [])
        if siblings[-1:] != [label]:  # a run of like elements is one node
            siblings.append(label)
        open_elements.append((tag, f"{place}>{label}", len(elements)))
        elements.append(_Element(parent, kind, says))
        sizes.append(0)
    if at < len(html):
        text.append(html[at:])
    end_block()
    hints = _judge(elements, sizes)
    return [(place, ",".join(children.get(place.rpartition(">")[0], ())), max(0.0, hints[element]), words)
            for place, element, words in blocks]


BLOCKS = "array<struct<place: long, style: long, hint: double, text: string>>"


def _parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    digest = lambda text: xxhash.xxh64_intdigest(text.encode(errors="replace")) - (1 << 63)
    kind = pa.list_(pa.struct([("place", pa.int64()), ("style", pa.int64()), ("hint", pa.float64()), ("text", pa.string())]))
    for batch in batches:
        yield pa.array([[{"place": digest(place), "style": digest(style), "hint": hint, "text": text}
                         for place, style, hint, text in blocks_of(html.as_py() or "")] for html in batch], kind)


def host_of(url: Column) -> Column:
    """A page's host in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def _repeats(counts: DataFrame, site: list[str], value: str) -> DataFrame:
    """Per site and place the sum of ``n log n`` over its values, where ``n``
    pages share a value, and the numbers of pages and of values."""
    return (counts.groupBy(*site, "place", value).agg(F.sum("n").alias("n")).groupBy(*site, "place")
            .agg(F.sum(F.col("n") * F.log("n")).alias(f"{value}_shared"), F.sum("n").alias(f"{value}_n"),
                 F.count("*").alias(f"{value}_values")))


def importances(blocks: DataFrame) -> DataFrame:
    """Columns ``host, place, importance`` (0 to 1) from parsed ``blocks``
    (``host, page, place, style, hint, words``).

    A value that ``n`` of ``m`` pages share has the entropy ``log n / log m``:
    1 if all have it, 0 if only one has.  ``page`` identifies a page's content:
    copies of one page count once, else an article that a site repeats would
    look like a notice.  A place is as important as it is in the tree, its host's
    or that of all, where its texts repeat more.  The trees decide where the markup
    says nothing, and remove from main text what nearly all pages repeat."""
    count = lambda value: materialize(
        blocks.select("host", "page", "place", value).distinct().groupBy("host", "place", value)
        .agg(F.count("*").alias("n")), value)
    words, styles = count("words"), count("style")

    def by(site: list[str], name: str) -> DataFrame:
        pages = F.col("style_n")  # a place has one style on each page
        varied = lambda value: 1 - F.col(f"{value}_shared") / F.greatest(
            F.col(f"{value}_n") * F.log(pages), F.lit(1e-9))
        damped = F.pow(F.lit(DAMPING), F.col("style_values"))
        return (_repeats(words, site, "words").join(_repeats(styles, site, "style"), [*site, "place"])
                .select(*site, "place", F.greatest((1 - damped) * varied("style") + damped * varied("words"),
                                                   1 / (pages + 1)).alias(name)))  # few pages prove little

    hints = blocks.groupBy("host", "place").agg(F.avg("hint").alias("hint"))
    return hints.join(by(["host"], "own"), ["host", "place"]).join(by([], "all"), "place").select(
        "host", "place", "hint", "own", "all",
        ((MARKUP_WEIGHT * F.col("hint") + F.least("own", "all", F.lit(MOST_VARIED))) / (MARKUP_WEIGHT + 1)).alias("importance"))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Columns ``key``, ``url`` and ``text`` for every page: the blocks at
    places of some importance, in page order, joined by line breaks.

    Null or empty HTML gives an empty text; pages without a host are one site.
    Each page is joined only with those of its own places that are removed, as a
    site's places can grow in number with its pages.  Pages of a site with the same
    places, its layouts, share them: where layouts are few, no text is shuffled."""
    parsed = materialize(pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
        F.arrow_udf(_parse, BLOCKS)(F.col(html)).alias("blocks")), "blocks")
    page = F.xxhash64(F.transform("blocks", lambda block: block["text"]))
    unnamed = F.replace("block.text", "host")  # one footer on many hosts, each with its own name
    seen = (parsed.select("host", page.alias("page"), F.explode("blocks").alias("block"))
            .select("host", "page", "block.place", "block.style", "block.hint", F.xxhash64(unnamed).alias("words")))
    unimportant = materialize(importances(seen).where(F.col("importance") < LEAST_IMPORTANCE).select("host", "place"), "removed")
    places = F.array_sort(F.array_distinct(F.transform("blocks", lambda block: block["place"])))
    layouts = parsed.select("host", places.alias("places")).distinct()
    removed = materialize(  # stored, so that its size is known before the pages' text is dealt out
        layouts.select("host", F.xxhash64("places").alias("layout"), F.explode("places").alias("place"))
        .join(unimportant, ["host", "place"], "left_semi")
        .groupBy("host", "layout").agg(F.collect_list("place").alias("removed")), "layouts")
    left = F.filter("blocks", lambda block: ~F.array_contains(F.coalesce("removed", F.array().cast("array<long>")), block["place"]))
    return parsed.withColumn("layout", F.xxhash64(places)).join(removed, ["host", "layout"], "left").select(
        F.col("key").alias(key), F.col("url").alias(url),
        F.array_join(F.transform(left, lambda block: block["text"]), "\n").alias("text"))
