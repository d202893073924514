"""Main text of web pages, with boilerplate found by what repeats on a host.

The words outside article markup of all pages of a host form one stream, and its suffixes are
sorted by their first ``RUN_WORDS`` words (equal beginnings meet in one group, which is all a
suffix array is needed for here). Beginnings that recur on a real share of the host's different pages
mark boilerplate; equal pages count as one, so copies of a page keep their text, and so do passages
that a few pages quote. Page by page the words they cover are removed and the other runs stay. On
hosts of one or two different pages nothing can be told apart. Article markup vouches for its own text:
a passage that several articles quote is kept, and where a page has such markup nothing outside it
is main text. Menus, headers, footers, adverts and the like go by their tags and names.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.llm.tables import read_table

RUN_WORDS = 8
# A run is boilerplate from so many different pages of a host on, and from this share of them.
LEAST_PAGES, LEAST_SHARE = 3, 0.1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b"
    r"(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements, and names in their class, id or role, that never hold main text.
_LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
_LEFT_OUT_NAMES = re.compile(
    # As a part of a name too (cookie-bar), unless it says what else is on the page (no-sidebar).
    r"(?<![a-z0-9])(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<!without[-_])"
    r"(?:ads?|advert\w*|promo\w*|sponsor\w*|cookies?|comments?|sidebar|navbar|nav|newsletter|"
    r"breadcrumbs?|pagination|popup)(?![a-z0-9])"
    # Only as a whole name: entry-header or search-results may well hold main text.
    r"|(?:^|\s)(?:navigation|menu|header|footer|aside|banner|consent|notices?|modal|subscribe|"
    r"complementary|related|share|social|contentinfo|search|(?:site|page|main|top)[_-](?:navigation|menu|"
    r"header|footer)|related[_-](?:posts|articles)|(?:share|social)[_-](?:buttons|links|share))(?=$|\s)", re.I)
# Elements and names that hold the main text.
_WHOLE = {"html", "body", "main"}
_MAIN_NAMES = re.compile(r"(?:^|\s)(?:content|main|(?:main|post|entry|article|page)[_-]content|"
                         r"(?:article|story|post)[_-]?body)(?=$|\s)", re.I)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
# Elements that end an open one of these kinds, unless the list or table around it began later.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
         "th": ({"td", "th"}, {"tr", "table"})}


def _implied_end(open_: list[tuple[str, str]], name: str) -> int:
    """How many open elements stay open when ``name`` begins: end tags may be left out."""
    keep = len(open_)
    if name not in _INLINE:  # a paragraph holds inline elements only
        at = keep - 1
        while at >= 0 and open_[at][0] in _INLINE:
            at -= 1
        if at >= 0 and open_[at][0] == "p":
            keep = at
    if name in _ENDS:
        ended, around = _ENDS[name]
        for at in range(keep - 1, -1, -1):
            if open_[at][0] in around:
                break
            if open_[at][0] in ended:
                return at
    return keep


def _kind(name: str, attributes: str, vouched: bool) -> str:
    """Whether an element hides its text, vouches for it, or neither.

    The outermost article is main text whatever it is named; one inside it may be a comment.
    """
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
    if name in _LEFT_OUT or name == "head":
        return "hidden"
    if names and name not in _WHOLE and (name != "article" or vouched) and _LEFT_OUT_NAMES.search(names):
        return "hidden"
    if name in ("article", "main") or "articleBody" in attributes:
        return "vouched"
    return "vouched" if names and name not in _WHOLE and _MAIN_NAMES.search(names) else ""


def page_parts(page: str) -> tuple[str, str]:
    """Readable text inside article markup, and the text outside it, with blocks kept apart."""
    inside: list[str] = []
    outside: list[str] = []
    open_: list[tuple[str, str]] = []
    hidden = vouched = at = 0

    def add(text: str) -> None:
        if text and not hidden:
            (inside if vouched else outside).append(text)

    def close(keep: int) -> None:
        nonlocal hidden, vouched
        for _, kind in open_[keep:]:
            hidden -= kind == "hidden"
            vouched -= kind == "vouched"
        del open_[keep:]

    for m in _MARKUP.finditer(page):
        add(html.unescape(page[at:m.start()]))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            add(" ")
        if m[2]:
            found = [i for i, (n, _) in enumerate(open_) if n == name]
            if found:
                close(found[-1])
        elif name not in _VOID:
            close(_implied_end(open_, name))
            kind = _kind(name, m[4], vouched > 0)
            if kind or name not in _INLINE:
                open_.append((name, kind))
                hidden += kind == "hidden"
                vouched += kind == "vouched"
    add(html.unescape(page[at:]))
    return " ".join("".join(inside).split()), " ".join("".join(outside).split())


def _all_outside(page: str) -> list[str]:
    """Words outside article markup, menus and footers included: where boilerplate shows."""
    bare = re.sub(r"<(?:article|main)\b.*?(?:</(?:article|main)\s*>|\Z)", " ", page, flags=re.S | re.I)
    return html.unescape(_MARKUP.sub(" ", bare)).split()


def _runs(words: list[str]) -> Iterator[int]:
    """A hash of the words that each suffix begins with."""
    for i in range(max(1, len(words) - RUN_WORDS + 1) if words else 0):
        run = "\0".join(words[i:i + RUN_WORDS]).encode("utf-8", "replace")
        yield int.from_bytes(hashlib.blake2b(run, digest_size=8).digest(), "big", signed=True)


def _content(page: str, outside: list[str]) -> int:
    """A hash that equal pages share: of their words, or of all markup if articles hold some words."""
    text = page if re.search(r"<(?:article|main)\b", page, re.I) else " ".join(outside)
    digest = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of every page, and one row without a run that stands for the page itself."""
    for batch in batches:
        hosts, pages, contents, runs = [], [], [], []
        for number, host, page in zip(*(batch[c].to_pylist() for c in ("page_id", "host", "html")),
                                      strict=True):
            words = _all_outside(page or "")
            own = [None, *set(_runs(words))]
            hosts += [host] * len(own)
            pages += [number] * len(own)
            contents += [_content(page or "", words)] * len(own)
            runs += own
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (pages, contents, runs))],
            names=["host", "page", "content", "run"])


def main_text(page: str, repeated: set[int]) -> str:
    """Main text of one page, given the runs that are boilerplate on its host."""
    inside, outside = page_parts(page)
    if inside:
        return inside
    words = outside.split()
    covered = [False] * len(words)
    for i, run in enumerate(_runs(words)):
        if run in repeated:
            covered[i:i + RUN_WORDS] = [True] * len(covered[i:i + RUN_WORDS])
    return " ".join(w for w, c in zip(words, covered, strict=True) if not c)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "", set(runs or ())) for page, runs in
                 zip(batch["html"].to_pylist(), batch["runs"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs page_id (unique), url and html; other columns are ignored. Returns page_id, url,
    text and n_chars (its code points). Character references are decoded and white space becomes
    single spaces. End tags may be left out where HTML allows it. Null and empty pages, and pages of nothing but boilerplate, have an empty text.
    Pages without a url count as one host.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#:]+)", 1))
    suffixes = pages.select("page_id", host.alias("host"), "html").mapInArrow(
        _suffixes, "host string, page long, content long, run long")
    spread = (suffixes.groupBy("host", "run").agg(F.count_distinct("content").alias("_pages"))
              .filter(F.col("_pages") >= LEAST_PAGES))
    hosts = spread.filter("run is null").select("host", F.col("_pages").alias("_all"))
    shared = (spread.filter("run is not null").join(hosts, "host")
              .filter(F.col("_pages") >= LEAST_SHARE * F.col("_all")).select("host", "run"))
    marks = (suffixes.join(shared, ["host", "run"]).groupBy("page")
             .agg(F.collect_set("run").alias("runs")))
    return (pages.join(marks, F.col("page_id") == F.col("page"), "left")
            .select("page_id", "url", "html", "runs")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_text(read_table(spark, data_dir, "pages"))
