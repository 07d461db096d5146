"""Main text of web pages by deducing the template that a host's pages share.

A token is the text of a block together with the elements around it, or those
elements themselves.  Tokens with the same number of occurrences
on every page belong together: they come from one piece of a template.
Occurrence vectors are compared by a random weight for each page, summed per
token, so no host is gathered in one place.  Text of large classes that most
pages with the same elements around it have is the template's and is left out,
whatever its elements are called.  So are menus, adverts and the like that
vary between pages, by the names of their elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import stored

# A class of the template has so many words and elements and is on so many pages.
LEAST_TOKENS = 3
LEAST_PAGES = 3
# Its texts are on this share of the pages that have text in the same elements.  What fewer pages
# share is an article in several versions.
LEAST_SHARE = 0.9
# Shorter texts, such as subheadings, are repeated by the articles themselves.
LEAST_WORDS = 3

# Comments, elements whose content is no markup, declarations and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# What numbers a page in an id or class.
_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")

# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that do not end the block of text they stand in.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small "
                    "span strong sub sup time tt u var wbr".split())
# Elements that end an open one of the named kinds when they start, as its end tag may be left out.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"},
         "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}}
_TABLE = frozenset("table caption thead tbody tfoot tr td th".split())

# Elements, and words in a class, id or role, of what is not the article.
_ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
# A class on these tells of the page's layout, not of what they hold.
_FRAME = frozenset("html body main article".split())
_ARTICLE = frozenset(("article", "main"))
_ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|"
    r"header|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
    r"comments?|respond|disqus|login|search)(?:$|[^a-z])", re.I)


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, text) of a page in order: text, open or close.

    ``name`` is the tag with its class, id and role.
    """
    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            yield "text", "", page[at:found.start()]
        at = found.end()
        if found[3]:
            tag = found[3].lower()
            names = " ".join("".join(x) for x in _NAME.findall(found[4])) if found[4] else ""
            yield "close" if found[2] else "open", f"{tag} {names}".strip(), ""
    if at < len(page):
        yield "text", "", page[at:]


@lru_cache(1 << 16)
def _is_aside(name: str, inside_article: bool, by_words: bool = True) -> bool:
    tag, _, names = name.partition(" ")
    if tag in _FRAME:
        return False
    if tag == "header":
        return not inside_article
    return tag in _ASIDE or bool(by_words and names and _ASIDE_WORDS.search(names))


def _tag(name: str) -> str:
    return name.partition(" ")[0]


def _open(stack: list[str], name: str) -> None:
    """Put an element on the stack of open ones, after those that end where it starts."""
    tag = _tag(name)
    ended = _ENDS.get(tag, frozenset()) | {"p"}
    while tag not in _INLINE:
        last = next((i for i in reversed(range(len(stack))) if _tag(stack[i]) not in _INLINE), None)
        if last is None or _tag(stack[last]) not in ended:
            break
        del stack[last:]
    stack.append(name)


def _close(stack: list[str], tag: str) -> None:
    """End the innermost open element of this tag; an end tag without a start changes nothing."""
    for i in reversed(range(len(stack))):
        other = _tag(stack[i])
        if other == tag:
            del stack[i:]
            return
        if tag in _INLINE and other not in _INLINE or other in ("td", "th", "table") and tag not in _TABLE:
            return


@lru_cache(1 << 16)
def _shape(name: str) -> str:
    """An element's name without what differs from page to page: numbers, and the classes of the frame."""
    tag = _tag(name)
    return "" if tag in _INLINE else f"/{tag}" if tag in _FRAME else "/" + _NUMBER.sub("", name)


def _token(*parts: str) -> int:
    digest = blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def pieces(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text of each block, with the names of the blocks and asides around it.

    Blocks start with a blank.  An aside within a line is a piece of its own.
    An article or main element starts with an empty piece, so that it is seen
    without text too.
    """
    stack: list[str] = []
    around: tuple[str, ...] = ()
    parts: list[str] = []
    for kind, name, text in elements(page):
        if kind == "text":
            parts.append(html.unescape(text))
            continue
        tag = _tag(name)
        if tag == "br":
            parts.append(" ")
            continue
        if kind == "close":
            _close(stack, tag)
        elif tag not in _VOID:
            _open(stack, name)
        now = tuple(name for name in stack if _tag(name) not in _INLINE or _is_aside(name, False))
        if tag not in _INLINE or now != around:
            text = "".join(parts)
            blank = text.isspace()
            if text and not blank:
                yield around, text
            if kind == "open" and tag in _ARTICLE:
                yield now, ""
            around, parts = now, [" "] if blank or tag not in _INLINE else []
    text = "".join(parts)
    if text.strip():
        yield around, text


def tokens(around: tuple[str, ...], text: str) -> tuple[int, int]:
    """The tokens of a piece of text and of the elements around it."""
    path = "".join(map(_shape, around))
    return _token(path, " ".join(text.split())), _token(path)


def main_text(page: str, template: frozenset[int]) -> str:
    """The article's text: white space made single, blocks joined by a blank.

    Class words make no aside of an element that holds all there is besides
    the template.  If the greater part of an article is in the template, the
    page is a version of others and keeps it.
    """
    found = list(pieces(page))
    inside = [next((i for i, name in enumerate(around) if _tag(name) in _ARTICLE), len(around)) for around, _ in found]
    fixed = [bool(template and text) and tokens(around, text)[0] in template and (
        article == len(around) or len(text.split()) >= LEAST_WORDS) for article, (around, text) in zip(inside, found)]
    known_words, own_words = (sum(len(text.split()) for article, (around, text), known in zip(inside, found, fixed)
                                  if article < len(around) and known is kind) for kind in (True, False))
    if known_words > own_words:
        fixed = [known and article == len(around) for article, (around, _), known in zip(inside, found, fixed)]
    holders = 0
    if template:
        holders = len(commonprefix([around for (around, _), known in zip(found, fixed) if not known and not any(
            _is_aside(name, False, False) for name in around)]))
    kept, articles = [], []
    for article, (around, _) in zip(inside, found):
        kept.append(not any(_is_aside(name, i > article, i >= holders) for i, name in enumerate(around)))
        articles.append(kept[-1] and article < len(around))
    if any(articles):
        kept = articles
    varying = [keep and not known for keep, known in zip(kept, fixed)]
    if any(keep and text for keep, (_, text) in zip(varying, found)):
        kept = varying
    return " ".join("".join(text if keep else " " for keep, (_, text) in zip(kept, found) if text).split())


def _host(url: str = "url"):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def templates(pages: DataFrame) -> DataFrame:
    """(host, texts): the tokens of the texts in each host's template."""

    def count(batches):
        for batch in batches:
            rows = []
            for host, page, text in zip(*(c.to_pylist() for c in batch.columns)):
                found: Counter[tuple[int, int, int]] = Counter()
                for around, piece in pieces(text or ""):
                    if piece:
                        token, path = tokens(around, piece)
                        found[token, path, len(piece.split())] += 1
                        found[path, path, 1] += 1
                rows += [(host, page, *key, n) for key, n in found.items()]
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)],
                ["host", "page", "token", "path", "words", "n"])

    weight = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 40))
    counted = pages.select(_host().alias("host"), weight.alias("page"), "html").mapInArrow(
        count, "host string, page long, token long, path long, words long, n long")
    vectors = stored(counted.groupBy("host", "token", "path", "words").agg(
        F.sum((F.col("n") * F.col("page")).cast("decimal(38,0)")).alias("vector"),
        F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= LEAST_PAGES), "tokens")
    total = vectors.where("token = path").select("host", "path", F.col("pages").alias("total"))
    fixed = (F.col("token") != F.col("path")) & (F.col("pages") >= LEAST_SHARE * F.col("total"))
    return (vectors.join(total, ["host", "path"]).groupBy("host", "vector", "pages")
            .agg(F.sum("words").alias("size"), F.collect_set(F.when(fixed, F.col("token"))).alias("texts"))
            .where((F.col("size") >= LEAST_TOKENS) & (F.size("texts") > 0))
            .groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts")))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; the text is empty where there is none.

    A NULL html counts as empty and a NULL or relative url as a host of its
    own.  Pages of a host without a template are read by their element names
    alone.  Repeated rows each give a row.
    """
    pages = pages.select("page_id", "url", "html")
    found = stored(templates(pages), "templates")

    def read(batches):
        for batch in batches:
            texts = [main_text(page or "", frozenset(fixed or ())) for page, fixed in zip(
                batch["html"].to_pylist(), batch["texts"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    joined = pages.withColumn("host", _host()).join(found, "host", "left")
    return joined.select("page_id", "url", "html", "texts").mapInArrow(
        read, "page_id long, url string, text string")
