"""Article body extraction from crawled HTML.

The one step that runs Python inside tasks: HTML parsing has no Spark
built-in.  Pages are parsed with the standard library's ``html.parser`` in
an Arrow UDF, which hands texts back every few pages, so that its memory
doesn't grow with the number of pages.

Extraction rule:

1. Try the container selectors in order (default ``.post-content``,
   ``article .content``, ``.article-content``, ``main article``), each
   using only the first element it matches in document order.
2. In that container take the ``p`` and ``h1``-``h6`` descendants in
   document order, keep texts longer than 20 characters, join with spaces.
3. Accept the result if it is longer than 200 characters, else try the
   next selector.
4. Fall back to every ``p`` on the page longer than 20 characters.

An element's text is the concatenation of its stripped text nodes, without
separators; scripts, styles and comments do not count, entities are
decoded.  Unclosed tags stay open, but the next paragraph or block
ends an open ``p``, as HTML defines, so each text appears once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SELECTORS = (".post-content", "article .content", ".article-content", "main article")
MIN_PART_CHARS = 20
MIN_BODY_CHARS = 200
FALLBACK = "fallback"
ERROR = "error"
TEXT_TAGS = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})
# Elements that can't stand inside a paragraph: their start ends an open one.
CLOSES_PARAGRAPH = frozenset({"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
                              "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
                              "main", "nav", "ol", "p", "pre", "section", "table", "ul"})
SKIPPED_TEXT_TAGS = frozenset({"script", "style", "template"})
PAGES_AT_ONCE = 100  # whose texts are held before they go back to Spark


class Element:
    __slots__ = ("tag", "classes", "parent", "children")

    def __init__(self, tag: str, classes: frozenset[str], parent: "Element | None"):
        self.tag = tag
        self.classes = classes
        self.parent = parent
        self.children: list = []

    def iter(self):
        """Descendant elements in document order (pre-order)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text(self) -> str:
        """Stripped text nodes of the subtree, joined without separators."""
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag not in SKIPPED_TEXT_TAGS:
                    stack.extend(reversed(node.children))
            else:
                s = node.strip()
                if s:
                    parts.append(s)
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", frozenset(), None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._close_paragraph()
        classes = frozenset()
        for name, value in attrs:
            if name == "class" and value:
                classes = frozenset(value.split())
        node = Element(tag, classes, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def _close_paragraph(self):
        """End the open ``p`` of the innermost container, if there is one."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == "p":
                del self.stack[i:]
                return
            if self.stack[i].tag in CLOSES_PARAGRAPH:
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _simple_matches(node: Element, simple: tuple[str | None, frozenset[str]]) -> bool:
    tag, classes = simple
    return (tag is None or node.tag == tag) and classes <= node.classes


def compile_selector(selector: str) -> list[tuple[str | None, frozenset[str]]]:
    """A descendant chain of ``tag``, ``.class`` or ``tag.class`` parts."""
    chain = []
    for token in selector.split():
        tag, *classes = token.split(".")
        chain.append((tag or None, frozenset(c for c in classes if c)))
    return chain


def select_one(root: Element, chain) -> Element | None:
    """First element in document order matching a descendant chain."""
    *ancestors, last = chain
    for node in root.iter():
        if not _simple_matches(node, last):
            continue
        need = len(ancestors) - 1
        up = node.parent
        while need >= 0 and up is not None:
            if _simple_matches(up, ancestors[need]):
                need -= 1
            up = up.parent
        if need < 0:
            return node
    return None


def _joined_parts(nodes) -> str:
    parts = [t for t in (n.text() for n in nodes) if len(t) > MIN_PART_CHARS]
    return " ".join(parts)


def extract_body(html: str | None, selectors: Sequence[str] = DEFAULT_SELECTORS) -> tuple[str, str]:
    """(rule used, body text) for one page; ('', '') on empty input and
    ('error', '') if the page can't be parsed."""
    if not html:
        return "", ""
    try:
        root = parse_html(html)
        for selector in selectors:
            container = select_one(root, compile_selector(selector))
            if container is None:
                continue
            body = _joined_parts(n for n in container.iter() if n.tag in TEXT_TAGS)
            if len(body) > MIN_BODY_CHARS:
                return selector, body
        return FALLBACK, _joined_parts(n for n in root.iter() if n.tag == "p")
    except (AssertionError, ValueError, RecursionError):
        return ERROR, ""


EXTRACTED = T.StructType([T.StructField("rule", T.StringType()),
                          T.StructField("text", T.StringType())])


def extracted_batches(pages: Iterator[pa.Array], selectors: Sequence[str] = DEFAULT_SELECTORS) -> Iterator[pa.Array]:
    """Arrays of struct<rule, text> for arrays of pages, at most ``PAGES_AT_ONCE`` long."""
    kind = pa.struct([("rule", pa.string()), ("text", pa.string())])
    for batch in pages:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            found = [extract_body(html.as_py(), selectors) for html in batch.slice(start, PAGES_AT_ONCE)]
            yield pa.array([{"rule": rule, "text": text} for rule, text in found], kind)


def body_text_udf(selectors: Sequence[str] = DEFAULT_SELECTORS):
    """An Arrow UDF from an html column to struct<rule, text>.

    The extractor's code travels with the UDF (pickled by value), so
    executors need only the standard library and pyarrow.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    chosen = tuple(selectors)

    @F.arrow_udf(EXTRACTED)
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return extracted_batches(pages, chosen)

    return extract


def body_text(html: Column | str, selectors: Sequence[str] = DEFAULT_SELECTORS) -> Column:
    """struct<rule string, text string> extracted from ``html``."""
    c = F.col(html) if isinstance(html, str) else html
    return body_text_udf(selectors)(c)
