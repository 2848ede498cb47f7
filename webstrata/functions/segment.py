"""Splitting a page into dated fragments inside the executors.

A fragment is the visible text of one *container*: ``article``,
``section``, ``nav``, ``header``, ``footer``, ``aside``, an element whose
class is ``post``, ``comment`` or ``message``, or else ``body``.  Text in
``head``, ``script``, ``style`` and comments is ignored.  A head ends at the
first text or tag that belongs into a body, and a page without a ``body`` tag
has one all the same.  Each text node
belongs to its nearest container; containers are ordered by their start
tag.  The HTML is read with the standard library's tolerant parser and a
tag stack that closes unclosed elements, so cut-off pages and unclosed
``<p>`` or ``<b>`` tags still segment.
"""

from __future__ import annotations

import json
from html.parser import HTMLParser

CONTAINER_TAGS = {"article", "section", "nav", "header", "footer", "aside"}
CONTAINER_CLASSES = {"post", "comment", "message"}
SKIP_TAGS = {"head", "script", "style", "title", "noscript", "template"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
HEAD_TAGS = {"head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Fragment:
    __slots__ = ("tag", "node_id", "offset", "texts", "authors", "hrefs", "times", "heading")

    def __init__(self, tag, node_id, offset):
        self.tag, self.node_id, self.offset = tag, node_id, offset
        self.texts, self.authors, self.hrefs, self.times = [], [], [], []
        self.heading = False


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, _Fragment | None, bool, bool]] = []
        self.frags: list[_Fragment] = []
        self.body: _Fragment | None = None
        self._time_text: list[str] | None = None
        self._time_attr: str | None = None
        self._time_frag: _Fragment | None = None
        self._author_depth = 0

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def feed_page(self, html: str):
        self._line_starts = [0]
        for i, ch in enumerate(html):
            if ch == "\n":
                self._line_starts.append(i + 1)
        self.feed(html)
        self.close()

    def _body(self) -> _Fragment:
        if self.body is None:
            self.body = _Fragment("body", None, self._offset())
            self.frags.append(self.body)
        return self.body

    def _container(self) -> _Fragment:
        for _, frag, _, _ in reversed(self.stack):
            if frag is not None:
                return frag
        return self._body()

    def _end_head(self):
        """Close an open ``head`` that body content follows."""
        if self.stack and self.stack[-1][0] == "head":
            self.handle_endtag("head")

    def _skipping(self) -> bool:
        return any(skip for _, _, skip, _ in self.stack)

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in HEAD_TAGS:
            self._end_head()
        a = dict(attrs)
        classes = set((a.get("class") or "").split())
        frag = None
        if not self._skipping():
            if tag in CONTAINER_TAGS or classes & CONTAINER_CLASSES:
                frag = _Fragment(tag, a.get("id"), self._offset())
                self.frags.append(frag)
            elif tag == "body":
                frag = self._body()
                frag.node_id = frag.node_id or a.get("id")
        author = "author" in classes
        if tag not in VOID_TAGS:
            self.stack.append((tag, frag, tag in SKIP_TAGS, author))
            self._author_depth += author
        if self._skipping() or tag in HEAD_TAGS:
            return
        cur = self._container()
        if tag == "a" and a.get("href") is not None:
            cur.hrefs.append(a["href"])
        if tag in HEADING_TAGS:
            cur.heading = True
        if tag == "time":
            self._time_text, self._time_attr, self._time_frag = [], a.get("datetime"), cur

    def handle_endtag(self, tag):
        if tag == "time" and self._time_frag is not None:
            value = self._time_attr if self._time_attr else " ".join("".join(self._time_text).split())
            if value:
                self._time_frag.times.append(value)
            self._time_frag = self._time_text = None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for t in self.stack[i:]:
                    self._author_depth -= t[3]
                del self.stack[i:]
                return

    def handle_data(self, data):
        text = " ".join(data.split())
        if not text:
            return
        self._end_head()
        if self._skipping():
            return
        cur = self._container()
        cur.texts.append(text)
        if self._author_depth > 0:
            cur.authors.append(text)
        if self._time_text is not None:
            self._time_text.append(data)


def segment_html(html: str | None) -> list[dict]:
    """Ordered fragments of one page as dicts with the service's keys."""
    if not html:
        return []
    p = _Segmenter()
    p.feed_page(html)
    frags = [f for f in p.frags if f.texts]
    frags.sort(key=lambda f: f.offset)
    total = sum(len(" ".join(f.texts)) for f in frags) or 1
    out = []
    for f in frags:
        text = " ".join(f.texts)
        types = [t for t, present in (("title", f.heading), ("author", bool(f.authors)),
                                      ("date", bool(f.times)), ("link", bool(f.hrefs)), ("text", True))
                 if present]
        out.append({"type": types, "author": f.authors, "href": f.hrefs, "node": [f.tag],
                    "nodeId": [f.node_id] if f.node_id else [], "ratio": round(len(text) / total, 4),
                    "offset": f.offset, "text": text, "date": f.times})
    return out


def time_fragments(html: str) -> str:
    """An answer with the text of each ``<time>`` element of a page, which is its date as well.

    An example of a caller's own segmenter; it refuses pages that were cut off.
    """
    if "</html>" not in html:
        raise ValueError("the page is cut off")
    times = [before.rpartition(">")[2] for before in html.split("</time>")[:-1]]
    return json.dumps([{"text": t, "date": [t]} for t in times], ensure_ascii=False)


def segment_json(html: str | None) -> str:
    """The fragments of a page as the segmentation service's JSON answer.

    A page that the parser gives up on gets the reason instead, which is not
    JSON, so it is reported among the failed pages.
    """
    try:
        return json.dumps(segment_html(html), ensure_ascii=False)
    except (AssertionError, RecursionError, ValueError) as reason:
        return f"parser: {reason!r}"
