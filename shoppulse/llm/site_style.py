"""Main text of web pages, told from page furniture by comparing pages of a site.

The pages of a host are merged into one style tree: a node for every path of
block elements, with the variants of its children and of its text over all
pages. What varies from page to page is content; what looks and reads alike
everywhere is furniture. A node's importance mixes the entropy of both over its
whole branch, and branches of low importance are cut from every page. Elements
that declare their role, such as ``nav`` or ``article``, need no such evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import packed, quoted, sized, stored, unpacked

#: Branches below this importance are cut, if at least so many pages of the host have them.
LOW, MIN_PAGES = 0.15, 10
#: Weight that a child passes on to its parent, for each variant of the parent's children.
PASSED_ON = 0.9

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody "
    "tfoot thead tr ul".split())
_HIDDEN = frozenset("head script style noscript template iframe object svg canvas select textarea button "
                    "audio video map".split())
_FURNITURE = frozenset("nav footer aside menu dialog".split())
_CONTENT = frozenset(("article", "main"))
#: Elements whose id is mostly an anchor, made from the words of a heading.
_ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p section".split())
_CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "option": "option"}
#: Words in class, id and role that name furniture; the first group also above an article.
_COMMENTS = frozenset("comment comments disqus replies respond".split())
#: An id of only these words is that of a comment section, not of a heading's anchor.
_COMMENT_IDS = _COMMENTS | frozenset("area container list section thread wrapper".split())
_ROLES = _COMMENTS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies menu nav navbar navigation newsletter notice pager pagination popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that say nothing about what a branch holds. Only beside these does a role word count:
#: "share-buttons" names furniture, "share-price" doesn't.
_LAYOUT = frozenset(
    "area articles bar block bottom box btn button buttons col column container content footer form group "
    "header inner item items left link links list main module outer panel post posts right section site "
    "slot stories top unit wrap wrapper".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Comments, document types and other declarations; one that never ends takes the rest of the page.
_DECLARATION = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|"
                          r"<!doctype[^>\[]*(?:\[[^\]]*\]\s*)?(?:>|\Z)|<![^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
#: Block elements nested deeper than this belong to the branch above them.
DEEPEST = 50
#: An article this small against the text around it is not what the page is about.
TEASER = 0.1


def _words(value: str | None) -> set[str]:
    """The words of a class, id or role; a name that only contains a role word stays whole."""
    out: set[str] = set()
    for name in (value or "").split():
        words = {w.lower() for w in _NAME.findall(name)}
        out |= {"-".join(sorted(words))} if words & _ROLES and not words <= _ROLES | _LAYOUT else words
    return out


class _Page(HTMLParser):
    """Text blocks of a page in order, each with the path of block elements that hold it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool]] = []  # tag, path of blocks down to it, hidden
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.children: dict[tuple[str, ...], list[str]] = {}
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def parse_html_declaration(self, i: int) -> int:
        return _DECLARATION.match(self.rawdata, i).end()

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self.parse_html_declaration(i)

    def _path(self) -> tuple[str, ...]:
        return self.open[-1][1] if self.open else ()

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self._path(), text))
            self.text = []

    def _close_to(self, at: int) -> None:
        if any(tag in _BLOCK for tag, _, _ in self.open[at:]):
            self._end_block()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK:
            self._end_block()
            ends = _CLOSED_BY.get(tag, "").split()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == "p" or self.open[at][0] in ends:
                    self._close_to(at)
                elif self.open[at][0] in _BLOCK:
                    break
        if tag in ("br", "td", "th", "img"):
            self.text.append(" ")
        if tag in _VOID:
            return
        given, label = dict(attrs), tag
        if given:
            words = {a: _words(given.get(a)) for a in ("class", "id", "role")}
            if tag in _ANCHORED and not (tag == "section" and words["id"] <= _COMMENT_IDS):
                words["id"] = set()
            label = ".".join([tag, *sorted(set().union(*words.values()))])
        path = self._path()
        if tag in _BLOCK:
            self.children.setdefault(path, []).append(label)
            path = path if len(path) >= DEEPEST else (*path, label)
        hidden = (tag in _HIDDEN or "hidden" in given or given.get("aria-hidden") == "true"
                  or bool(_NOT_SHOWN.search(given.get("style") or "")))
        self.open.append((tag, path, hidden or bool(self.open and self.open[-1][2])))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._close_to(at)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def _roles(blocks: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], bool | None]:
    """What is declared of each path of ``blocks`` and of the paths above it.

    True stands for content, False for furniture, None where nothing is
    declared. Names and forms make furniture only of a branch that holds at
    most half of the text around it: of the article, or of a page without one.
    """
    sizes: dict[tuple[str, ...], int] = {}
    first: dict[tuple[str, ...], tuple[str, ...]] = {}
    for path, text in blocks:
        tags = {label.split(".", 1)[0] for label in path}
        for i in range(len(path) + 1):
            sizes.setdefault(path[:i], 0)
            if not tags & _FURNITURE:
                sizes[path[:i]] += len(text)
                if "header" not in tags or tags & _CONTENT:
                    first.setdefault(path[:i], path)
    return {path: _declared(path, sizes, first) for path in sizes}


def _declared(path: tuple[str, ...], sizes: dict[tuple[str, ...], int],
              first: dict[tuple[str, ...], tuple[str, ...]]) -> bool | None:
    parts = [label.split(".") for label in path]
    start = next((i for i, p in enumerate(parts) if p[0] in _CONTENT), None)
    if any(p[0] in _FURNITURE for p in parts):
        return False
    for i, (tag, *names) in enumerate(parts):
        inside = start is not None and i >= start
        around = path[:start + 1] if inside and i > start else ()
        branch = path[:i + 1]
        most = 2 * sizes[branch] > sizes[around]
        if tag in ("html", "body", "main"):
            continue
        if _COMMENTS & set(names):
            # Comments may be longer than what they comment on, but they follow it.
            if not (most and first.get(around, ())[:i + 1] == branch):
                return False
        elif (inside or start is None) and (tag == "form" or _ROLES & set(names)) and not most:
            return False
    if start is None:
        return False if any(p[0] == "header" for p in parts) else None
    return True


def _undeclared_or_article(blocks: list[tuple[tuple[str, ...], str]],
                           roles: dict[tuple[str, ...], bool | None]) -> list[tuple[tuple[str, ...], str]]:
    """Blocks of the declared article; of a page without one, all that aren't declared furniture.

    Articles with less than a :data:`TEASER` of the text that is declared neither way stand
    beside the main text, and then both count.
    """
    sizes = {role: sum(len(text) for path, text in blocks if roles[path] is role) for role in (True, None)}
    wanted = (True,) if sizes[True] and sizes[True] >= TEASER * sizes[None] else (True, None)
    return [(path, text) for path, text in blocks if roles[path] in wanted]


def main_text(html: str | None, cut: set[str]) -> str:
    """Blocks of a page outside furniture and ``cut`` branches, joined by empty lines.

    Where a page declares its article, text outside it is furniture, unless the article is a mere teaser.
    Any markup is read as far as it can be: what a broken tag or comment spoils is left out.
    """
    if not html:
        return ""
    blocks = _Page(html).blocks
    return "\n\n".join(text for path, text in _undeclared_or_article(blocks, _roles(blocks)) if not (
        cut and any("/".join(path[:i]) in cut for i in range(1, len(path) + 1))))


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per page and node of its tree: hashes of the page, of the node's children and of its text."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = _Page(html)
            texts: dict[tuple[str, ...], list[str]] = {}
            for path, text in page.blocks:
                texts.setdefault(path, []).append(text)
            roles = _roles([*page.blocks, *((path, "") for path in page.children)])
            whole = hash_of(_undeclared_or_article(page.blocks, roles))
            for path in {*texts, *page.children}:
                if path and roles[path] is not False:
                    rows.append((host, "/".join(path), whole, hash_of(page.children.get(path)),
                                 hash_of(texts[path]) if path in texts else None))
        yield pd.DataFrame(rows, columns=["host", "path", "page", "style", "content"]).astype({"content": "Int64"})


def hash_of(value: object) -> int:
    """A 64-bit number that is the same for equal values in every process."""
    return int.from_bytes(xxhash.xxh64_digest(repr(value).encode("utf-8", "surrogatepass")), "big", signed=True)


def branches_to_cut(pages: DataFrame, low: float = LOW, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, cut``: paths of low importance in the style tree of each host.

    ``pages`` has ``host`` and ``html``. Copies of a page count once, whatever
    adverts and menus are around their text. A node of
    m pages has presentation importance -sum(p log_m p) over the variants of
    its children, and its text the share of log m that the pages' log number
    of distinct texts makes up.
    """
    seen = stored(pages.where("html is not null").mapInPandas(
        _variants, "host string, path string, page long, style long, content long")
        .groupBy("host", "path", "page").agg(F.min("style").alias("style"), F.min("content").alias("content")), "style")

    def entropy(variant: str) -> DataFrame:
        counts = seen.where(F.col(variant).isNotNull()).groupBy("host", "path", variant).agg(F.count("*").alias("n"))
        total = counts.groupBy("host", "path").agg(
            F.sum("n").alias("m"), F.count("*").alias("variants"), F.sum(F.col("n") * F.log("n")).alias("nlog"))
        spread = (F.log("m") - F.col("nlog") / F.col("m")) / F.log("m")
        return total.select("host", "path", "m", "variants", F.when(F.col("m") > 1, spread).otherwise(1.0).alias("e"))

    nodes = stored(entropy("style").select("host", "path", F.lit(True).alias("inner"), "m", "variants", "e").unionByName(
        entropy("content").select("host", "path", F.lit(False).alias("inner"), "m", "variants", "e")), "style")
    steps = F.split("path", "/")
    texts = nodes.where("not inner").select("host", "m", "e", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))).alias("path"))
    below = texts.groupBy("host", "path").agg((F.sum(F.col("e") * F.col("m")) / F.sum("m")).alias("below"))
    passed = F.pow(F.lit(PASSED_ON), F.col("variants"))
    importance = (1 - passed) * F.col("e") + passed * F.col("below")
    return (nodes.where("inner").where(F.col("m") >= min_pages).join(below, ["host", "path"])
            .where(importance < low).groupBy("host").agg(F.collect_set("path").alias("cut")))


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "text",
                   low: float = LOW, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``output``, which replaces one of its name.

    Character references are decoded and white space inside a block is one
    space. Null and empty pages have an empty text. Pages without a URL form a
    host of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(quoted(url)), r"^\w+://([^/?#:]+)", 1)), F.lit(""))
    cut = stored(branches_to_cut(pages.select(host.alias("host"), F.col(quoted(html)).alias("html")), low, min_pages), "style")

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if c is None else set(c)) for h, c in zip(htmls, cuts, strict=True)])

    rows = pages.select(packed(pages).alias("row"), host.alias("host")).join(sized(cut, 8192), "host", "left")
    return unpacked(rows, "row", {output: extract(F.col("row")[html], F.col("cut"))})
