"""Main text of web pages: elements that many pages of a site repeat are removed as its template.

Every element has a digest of its tags and text. Digests are counted per host and per section of it, such as a
language's pages, and an element that stands on many pages of either goes, with all it holds. What a template varies from page to page, such as a menu with a
link to each next article, gives itself away by its tag, role or class instead. Classes and ids are only hints:
they never remove the page's article, nor all of its text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.saved import saved

#: An element is part of a template if it stands on so many pages of a host or section, and on this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.5
#: A url's scheme, user, host and port, then up to two leading folders of its path: the page's section.
SECTION = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]+)(?::[^/?#]*)?((?:/[^/?#]+(?=/+[^/?#])){0,2})"
#: Elements that don't begin a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small"
    " span strike strong sub sup time tt u var wbr br td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup, and elements that never hold an article's text.
RAW = frozenset("script style noscript template textarea svg iframe title xmp".split())
OUTSIDE = frozenset("head nav footer aside button select menu dialog object audio video canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Whole class names and ids that tell what an element is for.
PURPOSES = frozenset(
    "nav navigation navbar navbar-nav nav-menu nav-links main-nav main-menu main-navigation site-navigation post-navigation menu"
    " menubar breadcrumb breadcrumbs header site-header page-header masthead footer site-footer page-footer sidebar aside"
    " widget widget-area toolbar notice cookie cookies cookie-notice cookie-banner cookie-consent consent gdpr ad ads adv advert"
    " adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner popup modal newsletter"
    " newsletter-signup subscribe subscription signup login share sharing share-buttons social-share sharedaddy social"
    " social-links related related-posts related-articles recommended comment comments comments-area comment-list"
    " comment-respond disqus disqus_thread respond replies pagination pager skip skip-link".split())
#: Those of readers' comments, which many pages mark as articles as well.
COMMENTS = frozenset(
    "comment comments comments-area comment-list comment-respond disqus disqus_thread respond replies".split())
#: Those that an article also uses for parts of its own.
OWN_PARTS = frozenset("header page-header masthead aside notice menu banner".split())
#: Elements whose id is the anchor of a heading in the text.
ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Elements that a page marks as its article; a header inside one has the article's own title.
MAIN = frozenset(["article", "main"])
#: An open paragraph, list item or the like ends where one of its kind begins, unless one of these is between.
ENDED_BY = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
SCOPES = frozenset("html body div article main section table ul ol dl blockquote td th li aside nav footer header form".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=[\s/]|$))""", re.I)


def is_outside(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element certainly holds something other than an article's text, by its tag or role."""
    if tag in OUTSIDE or tag == "header" and not in_main:
        return True
    if tag in ("html", "body") or not attributes:
        return False
    return any(name.lower() == "hidden" or name.lower() == "role" and value.strip("\"'").lower() in ROLES
               for name, value in ATTRIBUTE.findall(attributes))


def hints(tag: str, attributes: str, in_main: bool) -> frozenset[str]:
    """What in an element's class or id, or its being a form, suggests that it holds something other than an article's text."""
    found = frozenset(["form"] if tag == "form" else [])
    if tag in ("html", "body") or not attributes:
        return found
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "role" and value == "form":
            found |= {value}
        if name == "class" or name == "id" and not in_main and tag not in ANCHORS:
            purposes = PURPOSES.intersection(value.split())
            found |= purposes - OWN_PARTS if in_main else purposes
    return found & COMMENTS if tag in MAIN else found


def _without_doubtful(found: list[str], doubtful: list[range]) -> list[str]:
    """`found` without the blocks of doubtful elements. Where these hold all blocks, only what is doubtful within them goes."""
    while doubtful:
        outer, inner, end = [], [], 0
        for places in sorted(doubtful, key=lambda places: (places.start, -places.stop)):
            (outer if places.start >= end else inner).append(places)
            end = max(end, places.stop)
        dropped = {i for places in outer for i in places}
        if len(dropped) < len(found):
            return [text for i, text in enumerate(found) if i not in dropped]
        doubtful = inner
    return found


class _Element:
    __slots__ = ("tag", "first", "outside", "main", "doubtful", "comment", "parts")

    def __init__(self, tag: str, first: int, outside: bool, main: bool, doubtful: bool, comment: bool):
        self.tag, self.first, self.outside, self.main, self.doubtful, self.comment = tag, first, outside, main, doubtful, comment
        self.parts = [tag.encode()]


def blocks(html: str, template: Collection[int] = ()) -> tuple[list[str], set[int]]:
    """The blocks of a page's main text in order, and the digests of its elements.

    Elements in `template` are left out. Where a page marks an article, only its text counts.
    """
    found: list[tuple[str, bool]] = []
    doubtful: list[tuple[int, int]] = []
    digests: set[int] = set()
    stack = [_Element("", 0, False, False, False, False)]
    run: list[str] = []

    def flush() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            run.clear()
            if text:
                top = stack[-1]
                top.parts.append(text.encode("utf-8", "replace"))
                if not top.outside:
                    found.append((text, top.main))

    def close() -> None:
        flush()
        element = stack.pop()
        if len(element.parts) > 1:
            digest = xxhash.xxh3_64_intdigest(b"\0".join(element.parts)) - (1 << 63)
            stack[-1].parts.append(digest.to_bytes(8, "little", signed=True))
            digests.add(digest)
            if digest in template:
                del found[element.first :]
                while doubtful and doubtful[-1][1] > element.first:
                    doubtful.pop()
        if element.doubtful and len(found) > element.first:
            doubtful.append((element.first, len(found)))

    at = 0
    while token := TOKEN.search(html, at):
        run.append(html[at : token.start()])
        at = token.end()
        ends, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ends:
            if tag not in INLINE:
                if any(element.tag == tag for element in reversed(stack)):
                    while stack[-1].tag != tag:
                        close()
                    close()
                else:
                    flush()
            elif stack[-1].tag == tag:
                close()
            elif tag in ("td", "th"):
                run.append(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        in_main = stack[-1].main
        outside, hinted = is_outside(tag, attributes, in_main), hints(tag, attributes, in_main)
        if tag in INLINE and not ((outside or hinted) and tag not in VOID):
            if tag in ("br", "td", "th"):
                run.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        # Block elements end an open paragraph; list items, rows and the like end the one before.
        ended = ENDED_BY.get(tag, "p").split()
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ended:
                while len(stack) > depth:
                    close()
                break
            if stack[depth].tag in SCOPES:
                break
        parent = stack[-1]
        comment = parent.comment or bool(hinted & COMMENTS)
        main = (tag in MAIN or 'role="main"' in attributes) and not comment
        if main or tag == "h1":  # what holds an article isn't beside it, nor is a form around a whole page with its title
            for element in stack:
                element.doubtful = element.doubtful and not main and element.tag != "form"
        stack.append(_Element(
            tag, len(found), parent.outside or outside, parent.main or main, bool(hinted) and not main, comment))
    run.append(html[at:])
    while len(stack) > 1:
        close()
    flush()
    if any(main for _, main in found):
        # An article's blocks are numbered anew, without those beside it.
        number = [0, *accumulate(main for _, main in found)]
        doubtful = [(number[first], number[end]) for first, end in doubtful]
        found = [block for block in found if block[1]]
    return _without_doubtful([text for text, _ in found], [range(*places) for places in doubtful]), digests


def scopes(section: str | None) -> list[str]:
    """A section with all that it lies in, the host first."""
    names = (section or "").split("/")
    return ["/".join(names[:n]) for n in range(1, len(names) + 1)]


def templates(pages: DataFrame) -> DataFrame:
    """(section, template): digests of the elements that make up the template of each section and its host.

    Pages of one text count once, so that an article published under many addresses isn't taken for a template.
    A host or section adds at most as many elements as `1 / LEAST_SHARE` of its average pages.
    """

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scopes_, pages_, found = [], [], []
            for section, html in zip(batch["section"].to_pylist(), batch["html"]):
                text, digests = blocks(html.as_py() or "")
                page = xxhash.xxh3_64_intdigest("\n".join(text).encode("utf-8", "replace")) - (1 << 63)
                digests.add(0)  # stands for the page itself
                for scope in scopes(section):
                    scopes_ += [scope] * len(digests)
                    pages_ += [page] * len(digests)
                    found += digests
            yield pa.RecordBatch.from_arrays(
                [pa.array(scopes_, pa.string()), pa.array(pages_, pa.int64()), pa.array(found, pa.int64())],
                names=["scope", "page", "element"])

    pages = pages.where("section is not null")
    counts = saved(
        pages.select("section", "html").mapInArrow(elements, "scope string, page bigint, element bigint")
        .distinct().groupBy("scope", "element").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES), "elements")
    sizes = counts.where("element = 0").select("scope", F.col("n").alias("pages"))
    own = counts.where("element <> 0").join(sizes, "scope").where(F.col("n") >= LEAST_SHARE * F.col("pages")).groupBy(
        "scope").agg(F.collect_list("element").alias("own"))
    names = F.split("section", "/")
    within = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    return (pages.select("section").distinct().withColumn("scope", F.explode(within)).join(own, "scope")
            .groupBy("section").agg(F.array_distinct(F.flatten(F.collect_list("own"))).alias("template")))


def main_texts(pages: DataFrame) -> DataFrame:
    """`pages` (url, html and any others) without html, with text: blocks of the main text, parted by a blank line.

    White space within a block is one space, and character references are decoded. A page without html or without
    main text has an empty text. Pages without a host in their url have no template. Repeated rows stay.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", SECTION, 1)), F.lit(""))
    pages = pages.drop("_section", "_template", "text").withColumn("_section", F.concat(host, F.regexp_extract("url", SECTION, 2)))
    known = saved(templates(pages.select(F.col("_section").alias("section"), "html")), "templates").toDF("_of", "_template")
    others = [name for name in pages.columns if name not in ("html", "_section")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(blocks(html.as_py() or "", frozenset(template.as_py() or ()))[0])
                     for html, template in zip(batch["html"], batch["_template"])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in others), pa.array(texts, pa.string())], names=[*others, "text"])

    kinds = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in others)
    return (pages.join(known, pages["_section"] == known["_of"], "left").select(*others, "html", "_template")
            .mapInArrow(extract, f"{kinds}, text string"))
