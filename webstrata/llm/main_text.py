"""Main text of web pages by composite text density.

Every node of a page's DOM gets a density: its characters per tag, lowered
for text inside links.  A node whose children's densities have the largest
sum holds the article; the smallest density between it and the body is the
threshold above which other parts of the page belong to the text as well.
So do the rest of the article element around that node, apart from lists of
links, and headings and paragraphs right beside it.
Parts that declare themselves as page furniture (menus, footers, forms,
adverts, comments and so on) are taken out first, unless they hold most of
the page's text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article's text.
FURNITURE = set("annotation annotation-xml audio button canvas dialog embed footer form iframe input map menu nav noscript object "
                "script select style svg template textarea title video aside".split())
#: Values of a class, id or role that mark page furniture.
FURNITURE_NAMES = set("banner breadcrumb breadcrumbs complementary consent "
                      "contentinfo cookie cookies cookie-banner cookie-consent cookie-notice copyright footer form gdpr "
                      "login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
                      "promo promotion related related-posts search share sharing sidebar signup site-footer site-header "
                      "social subscribe toolbar topbar widget".split())
#: Those that mark what readers or advertisers wrote, which can be longer than the article.
GUEST_NAMES = set("ad ads advert adverts advertisement advertising comment comments comment-body comment-list comments-area "
                  "disqus disqus_thread respond sponsor sponsored".split())
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 "
             "h4 h5 h6 header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr "
             "ul".split()) | FURNITURE - {"annotation", "annotation-xml"}
#: Open elements that a start tag ends, and the elements that keep it from looking further out.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
#: A tag in which a cut-off page ends.
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
PARAGRAPH = ({"p"}, {"button", "td", "th", "table", "caption", "object"})


class Page(HTMLParser):
    """Nodes and texts of a page in document order; node 0 is the page itself."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [-1]
        self.removed, self.marked, self.guests = [False], [False], [False]
        self.texts: list[tuple[int, str]] = []  # node and text; an empty text parts two blocks
        self.open = [0]
        self.feed(UNFINISHED_TAG.sub("", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        ends, within = ENDS.get(tag) or (PARAGRAPH if tag in BLOCKS else ((), ()))
        for i in range(len(self.open) - 1, 0, -1) if ends else ():
            name = self.tags[self.open[i]]
            if name in ends:
                del self.open[i:]
            if name in ends or name in within:
                break
        if tag == "br":
            self.texts.append((self.open[-1], " "))
            return
        names = {w for k, v in attrs if v and k in ("class", "id", "role") for w in v.lower().split()}
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        outer_header = (tag == "header" or "header" in names) and not any(self.tags[i] in ARTICLE for i in self.open)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.removed.append(tag in FURNITURE and tag != "form" or hidden)
        self.marked.append(tag == "form" or outer_header or not names.isdisjoint(FURNITURE_NAMES))
        self.guests.append(not names.isdisjoint(GUEST_NAMES))
        if tag in BLOCKS:
            self.texts.append((len(self.tags) - 1, ""))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] == tag:
                if tag in BLOCKS:
                    self.texts.append((self.open[i], ""))
                del self.open[i:]
                return

    def handle_data(self, data):
        self.texts.append((self.open[-1], data))

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>``, which is no part of HTML, as browsers do."""
        return self.parse_bogus_comment(i, 0)


def _text_sizes(page: Page, out: list[bool]) -> list[int]:
    """Characters in each node outside links and the nodes that are out."""
    n = len(page.tags)
    skipped, sizes = [False] * n, [0] * n
    for i in range(1, n):
        skipped[i] = skipped[page.parents[i]] or out[i] or page.tags[i] == "a"
    for node, text in page.texts:
        if not skipped[node]:
            sizes[node] += len("".join(text.split()))
    for i in range(n - 1, 0, -1):
        sizes[page.parents[i]] += sizes[i]
    return sizes


def _furniture(page: Page) -> list[bool]:
    """Whether each node is page furniture or lies in some.

    A form, or an element that only carries the name of furniture, is a frame
    around the page's content and stays if it holds most of the text, or one
    of the longest articles.  Comments and adverts without an article do not
    count as text here, unless there is no other.
    """
    n = len(page.tags)
    marked = [a or b for a, b in zip(page.marked, page.guests)]
    around = set()
    for node in range(n):
        if page.tags[node] in ARTICLE and not marked[node]:
            while (node := page.parents[node]) > 0 and node not in around and not (page.tags[node] in ARTICLE and marked[node]):
                around.add(node)
    removed = [a or b and i not in around for i, (a, b) in enumerate(zip(page.removed, page.guests))]
    sizes = _text_sizes(page, removed)
    if not sizes[0]:
        removed = page.removed
        sizes = _text_sizes(page, removed)
    frames = {i for i in range(n) if 2 * sizes[i] > sizes[0]}
    articles = [i for i in range(n) if page.tags[i] in ARTICLE and not marked[i] and sizes[i]]
    longest = max((sizes[i] for i in articles), default=0)
    for node in articles:
        while 2 * sizes[node] > longest and (node := page.parents[node]) > 0 and node not in frames:
            frames.add(node)
    out = [False]
    for i in range(1, n):
        out.append(out[page.parents[i]] or removed[i] or marked[i] and i not in frames)
    return out


def _densities(page: Page, out: list[bool]) -> tuple[list[float], list[bool]]:
    """Composite text density of each node, and whether most of its text is in links."""
    n = len(page.tags)
    chars, link_chars, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = page.tags[i] == "a" or in_link[page.parents[i]]
    for node, text in page.texts:
        size = 0 if out[node] else len(text) - text.count(" ")
        chars[node] += size
        link_chars[node] += size * in_link[node]
    for i in range(n - 1, 0, -1):
        if not out[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            links[up] += links[i] + in_link[i]
    share = link_chars[0] / max(1, chars[0])
    found = []
    for c, lc, t, lt in zip(chars, link_chars, tags, links):
        base = log(c / max(1, c - lc) * lc + share * c + e)
        found.append(c / max(1, t) * log(max(1, c) / max(1, lc) * max(1, t) / max(1, lt) + 1) / log(base + 1) if c else 0.0)
    return found, [2 * lc > c for c, lc in zip(chars, link_chars)]


def _widened(page: Page, out: list[bool], mostly_links: list[bool], best: int) -> tuple[set[int], set[int]]:
    """The article around the densest node with its headline, and the lists of links in it that stay out."""
    parents, tags = page.parents, page.tags
    path = [best]
    while parents[path[-1]] >= 0:
        path.append(parents[path[-1]])
    depth = next((i for i, node in enumerate(path) if tags[node] in ARTICLE), 0)
    top, inner = path[depth], {*path[1:depth + 1]}
    links = {i for i in range(len(tags)) if parents[i] in inner and i not in path and mostly_links[i]
             and tags[i] in BLOCKS and tags[i] != "p" and tags[i] not in HEADINGS}
    beside = [i for i in range(len(tags)) if parents[i] == parents[top] and not out[i]]
    chosen, at = {top}, beside.index(top) if top in beside else 0
    for neighbours in (reversed(beside[:at]), beside[at + 1:]):
        for i in neighbours:
            if mostly_links[i] or tags[i] != "p" and tags[i] not in HEADINGS:
                break
            chosen.add(i)
    return chosen, links


def main_text(html: str) -> str:
    """Text of a page's article, one line for each block."""
    page = Page(html)
    out = _furniture(page)
    density, mostly_links = _densities(page, out)
    parents, n = page.parents, len(page.tags)
    sums = [0.0] * n
    for i in range(1, n):
        sums[parents[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i] or density[i], page.tags[i] in ARTICLE, -i))
    chosen, links = _widened(page, out, mostly_links, best)
    path = {best}
    while parents[best] >= 0:
        best = parents[best]
        path.add(best)
    least = min(density[i] for i in path)
    chosen |= {i for i in range(n) if density[i] >= least and i not in path}
    kept = [False] * n
    for i in range(n):
        kept[i] = not out[i] and i not in links and (i in chosen or i > 0 and kept[parents[i]])
    blocks = [""]
    for node, text in page.texts:
        if not text:
            blocks.append("")
        elif kept[node]:
            blocks[-1] += text
    return "\n".join(x for x in (" ".join(b.split()) for b in blocks) if x)


def extract_main_text(html: Column) -> Column:
    """Main text of each page; empty for a null or empty page or one without text."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in pages], pa.string())

    return extract(html)
