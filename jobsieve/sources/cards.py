"""Job cards around detail links on card-style listing pages.

Finding a card needs the element tree (walk up from a link to the first
ancestor that offers to apply), which regular expressions cannot give.  A
Python function of one page therefore parses it with a small stack parser
built on the standard library's ``html.parser``, and only the matching links
come back.  Spark hands it about a hundred pages at a time, so a worker's
memory does not grow with the number of pages.
"""

from __future__ import annotations

import sys
from functools import cache
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions import vocab

CARDS = "array<struct<pos: int, href: string, title: string, card_text: string>>"

# Elements that never have content or an end tag.
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "frame",
}
_RAW_TEXT = {"script", "style"}


class _TreeBuilder(HTMLParser):
    """Builds a flat element tree with the span of text pieces of every element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        # element: [tag, parent, first_piece, end_piece, start_order, attrs, clean]
        self.elements: list[list] = [["#document", None, 0, None, -1, {}, True]]
        self.stack: list[int] = [0]
        self._data: list[str] = []
        self._order = 0

    def _flush(self):
        if self._data:
            text = "".join(self._data).strip()
            self._data = []
            if text:
                self.pieces.append(text)

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag == "a":
            for idx in self.stack:
                if self.elements[idx][0] == "a":
                    self.elements[idx][6] = False
        attr_map = {}
        for name, value in attrs:
            attr_map[name] = "" if value is None else value
        self.elements.append([tag, self.stack[-1], len(self.pieces), None, self._order, attr_map, True])
        self._order += 1
        if tag not in _VOID:
            self.stack.append(len(self.elements) - 1)
        else:
            self.elements[-1][3] = len(self.pieces)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self._close_top(explicit=False)

    def _close_top(self, explicit: bool):
        idx = self.stack.pop()
        self.elements[idx][3] = len(self.pieces)
        if not explicit:
            self.elements[idx][6] = False

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.elements[self.stack[depth]][0] == tag:
                while len(self.stack) - 1 > depth:
                    self._close_top(explicit=False)
                self._close_top(explicit=True)
                return

    def handle_data(self, data):
        top = self.elements[self.stack[-1]][0]
        if top in _RAW_TEXT:
            return
        self._data.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def finish(self):
        self.close()
        self._flush()
        while len(self.stack) > 1:
            self._close_top(explicit=False)
        self.elements[0][3] = len(self.pieces)

    def text(self, idx: int) -> str:
        el = self.elements[idx]
        return " ".join(self.pieces[el[2]:el[3]])


def _page_cards(body: str, url_hint: str, markers=tuple(vocab.CARD_MARKERS), max_up=vocab.CARD_MAX_ANCESTORS):
    tree = _TreeBuilder()
    tree.feed(body)
    tree.finish()
    text = cache(tree.text)  # links of one card share its text
    closed = [i for i, el in enumerate(tree.elements) if el[0] == "a" and el[6]]
    closed.sort(key=lambda i: tree.elements[i][4])
    for pos, idx in enumerate(closed):
        href = tree.elements[idx][5].get("href")
        if href is None or url_hint not in href:
            continue
        node = idx
        card = None
        for _ in range(max_up):
            parent = tree.elements[node][1]
            if parent is None:
                break
            node = parent
            lowered = text(node).lower()
            if any(marker in lowered for marker in markers):
                card = node
                break
        if card is None:
            parent = tree.elements[idx][1]
            card = parent if parent is not None else idx
        yield pos, href, text(idx), text(card)


def job_cards(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Detail links, their card text and the columns ``keep`` of their page, for pages ``(fetch_id, body, url_hint)``.

    The parser is shipped to the Python workers by value, so executors need
    only the standard library, not this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    markers, max_up = tuple(vocab.CARD_MARKERS), vocab.CARD_MAX_ANCESTORS

    def page_cards(body, url_hint):
        return None if body is None or url_hint is None else list(_page_cards(body, url_hint, markers, max_up))

    # Not with Arrow: its batches hold up to 10,000 whole pages.
    found = F.explode(F.udf(page_cards, CARDS, useArrow=False)("body", "url_hint"))
    return pages.select("fetch_id", *keep, found.alias("card")).select("fetch_id", "card.*", *keep)
