"""Main text of web pages by minimum-cut labelling of their blocks.

A page is split into blocks of text. Simple evidence (enclosing elements, class
names, links, length) gives each block a cost for being called content and one
for being called boilerplate; blocks next to each other in the page or close in
the element tree pay for different labels. The cheapest labelling of the whole
page is a minimum cut between content and boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakepress.session import read_table

# A comment, a declaration, or a tag with quoted attribute values.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|/?[A-Za-z][^>]*+(?:>|\Z)|[!?][^>]*+(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is never text of the page.
SKIPPED = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg",
           "select", "option", "button", "object", "video", "audio", "canvas", "xmp", "annotation", "annotation-xml"}
# Of these, those that run to the end of the page where nothing closes them.
RAW_TEXT = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "mstyle",
          "msub", "msup", "msubsup", "munder", "mover", "munderover", "mtable", "mtr", "mtd", "mpadded", "mphantom"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Elements that end when one of the given kind begins.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Evidence for content (positive) or boilerplate, by enclosing element and by name.
ELEMENT_EVIDENCE = {"article": 5.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0,
                    "form": -12.0, "header": -9.0, "menu": -12.0, "dialog": -12.0, "address": -3.0}
NAME_EVIDENCE = -12.0
PART_OF_NAME = -4.0  # for headings and paragraphs named, say, related-work
NO_ARTICLE = 1.5  # for every block of a page that marks no article
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification",
    "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar",
    "widget", "alert", "complementary", "contentinfo", "discussion", "sidenav", "topbar", "login",
}
CONTENT_NAMES = {"article", "content", "entry", "post", "story", "main", "body", "text"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

NEXT_TO = 0.25  # paid where neighbours in page order differ
SAME_PARENT = 1.5  # paid besides where they share their parent element


def blocks_of(html: str) -> list[tuple[str, float, int]]:
    """(text, evidence, parent element) of every non-empty block, in page order.

    Adverts inside a line of text are left out at once.
    """
    blocks: list[tuple[str, float, int]] = []
    # Open elements: name, evidence so far, serial number.
    path: list[tuple[str, float, int]] = [("", 0.0, 0)]
    opened: Counter[str] = Counter()  # names in ``path``
    unclosed: set[str] = set()  # names without another end tag
    parts: list[str] = []
    linked = serial = at = size = 0
    link_from = -1
    advert: tuple[int, int] | None = None  # depth of an open advert in a line, and its first part
    marked = False

    def flush() -> None:
        nonlocal linked, link_from, size, advert
        if advert:
            del parts[advert[1]:]
            advert = advert[0], 0
        raw, size = "".join(parts), 0
        text = " ".join(unescape(raw).split())
        if link_from >= 0:
            linked += len(raw) - link_from
            link_from = 0
        if text:
            place = advert[0] - 2 if advert else len(path) - 1
            name, evidence, number = path[place]
            if linked * 2 > len(raw):
                evidence -= 4.0
            evidence += 1.0 if name[:1] == "h" and name[1:].isdigit() else min(len(text) / 100, 2.0) - 0.5
            blocks.append((text, evidence, path[place - 1][2] if name in ("p", "li") else number))
        parts.clear()
        linked = 0

    while m := MARKUP.search(html, at):
        if m.start() > at:
            parts.append(html[at:m.start()])
            size += m.start() - at
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            size += 1
        if name == "a":
            if m[1] and link_from >= 0:
                linked, link_from = linked + size - link_from, -1
            elif not m[1]:
                link_from = size
        if name in INLINE and not advert:
            if not m[3] or m[1] or not NAMES.search(m[3]):
                if not m[1] or path[-1][0] != name:
                    continue
        if m[1]:
            if opened[name]:
                if name not in INLINE:
                    flush()
                while True:
                    last = path.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
                if advert and len(path) < advert[0]:
                    size -= sum(map(len, parts[advert[1]:]))
                    del parts[advert[1]:]
                    advert = None
            continue
        if name in SKIPPED:
            end = None if name in unclosed else re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(html, at)
            if end:
                at = end.end()
            elif name in RAW_TEXT:
                at = len(html)
            else:
                unclosed.add(name)
            continue
        if name not in INLINE:
            flush()
            if advert and path[advert[0] - 2][0] == "p":  # the new block ends the paragraph and all in it
                while len(path) >= advert[0]:
                    opened[path.pop()[0]] -= 1
                advert = None
            top = path[-1][0]
            if top in CLOSED_BY and (CLOSED_BY[top] is None or name in CLOSED_BY[top]):
                opened[path.pop()[0]] -= 1
        if name in VOID:
            continue
        evidence = path[-1][1] + ELEMENT_EVIDENCE.get(name, 0.0)
        marked = marked or name in ("article", "main")
        if m[3]:
            names = {n.lower() for found in NAMES.findall(m[3]) for n in "".join(found).split()}
            words = {w.lower() for n in NAMES.findall(m[3]) for w in NAME_PARTS.findall("".join(n))}
            if name in INLINE and names & ADVERT_NAMES and not advert:
                advert = len(path) + 1, len(parts)
            if words & BOILERPLATE_NAMES and name not in ("html", "body", "article", "main"):
                text_element = name == "p" or name[:1] == "h" and name[1:].isdigit()
                evidence += PART_OF_NAME if text_element and not names & BOILERPLATE_NAMES else NAME_EVIDENCE
            elif words & CONTENT_NAMES:
                evidence += 2.0
            if re.search(r"\bhidden\b|display\s*:\s*none", m[3], re.I):
                evidence += NAME_EVIDENCE
        serial += 1
        path.append((name, evidence, serial))
        opened[name] += 1
    parts.append(html[at:])
    flush()
    return blocks if marked else [(text, evidence + NO_ARTICLE, parent) for text, evidence, parent in blocks]


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labelling: true for the nodes on the content side.

    Node i pays ``abs(evidence[i])`` for a label against its evidence, and each
    edge its weight where its ends differ. Nodes whose evidence outweighs all
    their edges are settled first; maximum flow decides the others. Of equally
    cheap labellings the one with the least content is taken.
    """
    total = [0.0] * len(evidence)
    for (i, j), c in edges.items():
        total[i] += c
        total[j] += c
    if all(abs(e) > t for e, t in zip(evidence, total)):
        return [e > 0 for e in evidence]
    n = len(evidence)
    source, sink = n, n + 1
    # Arcs in pairs: arc k leads to heads[k] with room[k] left, and k ^ 1 leads back.
    heads: list[int] = []
    room: list[float] = []
    arcs: list[list[int]] = [[] for _ in range(n + 2)]

    def join(i: int, j: int, there: float, back: float) -> None:
        arcs[i].append(len(heads))
        arcs[j].append(len(heads) + 1)
        heads.extend((j, i))
        room.extend((there, back))

    for i, e in enumerate(evidence):
        join(*((source, i) if e > 0 else (i, sink)), abs(e), 0)
    for (i, j), c in edges.items():
        join(i, j, c, c)
    while True:
        # Distances from the source; then every shortest way with room is filled before the next search.
        level, queue = [-1] * (n + 2), deque([source])
        level[source] = 0
        while queue:
            i = queue.popleft()
            for k in arcs[i]:
                if room[k] > 1e-9 and level[heads[k]] < 0:
                    level[heads[k]] = level[i] + 1
                    queue.append(heads[k])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried, way, i = [0] * (n + 2), [], source
        while True:
            if i == sink:
                flow = min(room[k] for k in way)
                for k in way:
                    room[k] -= flow
                    room[k ^ 1] += flow
                full = next(p for p, k in enumerate(way) if room[k] <= 1e-9)
                i = heads[way[full] ^ 1]
                del way[full:]
            elif tried[i] < len(arcs[i]):
                k = arcs[i][tried[i]]
                if room[k] > 1e-9 and level[heads[k]] == level[i] + 1:
                    way.append(k)
                    i = heads[k]
                else:
                    tried[i] += 1
            elif way:
                i = heads[way.pop() ^ 1]
                tried[i] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """Content blocks joined by line ends; empty for null, empty or textless pages."""
    blocks = blocks_of(html or "")
    edges: dict[tuple[int, int], float] = {}
    last_in: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_TO
        if (j := last_in.get(parent)) is not None:
            edges[j, i] = edges.get((j, i), 0.0) + SAME_PARENT
        last_in[parent] = i
    kept = minimum_cut([round(4 * e) / 4 for _, e, _ in blocks], edges)
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page."""
    return pages.withColumn("text", _main_text(F.col(html)))


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = with_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
