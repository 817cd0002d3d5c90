"""Parse an HTML page into text blocks and element subtree hashes."""

import re
from collections import Counter
from html.parser import HTMLParser

import xxhash

from shelfcast.llm import page_layout
from shelfcast.llm.page_layout import Block, Element

SCHEMA = (
    "texts array<string>, standings array<tinyint>, content long, "
    "subtrees array<struct<hash: long, first: int, last: int, in_story: boolean>>"
)

# HTML tags grouped by layout and parsing behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}


def parse_outline(html: str) -> dict:
    """Return a page's block `texts`, their ranks (`standings`) and its `subtrees` as block ranges.

    `in_story` flags subtrees that overlap the likely article body, based on this page alone.
    `content` is a hash of the top-ranked blocks, so duplicates of an article share the same value.
    """
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    texts = [block.text for block in parser.blocks]
    ranks, in_story = page_layout.rank_blocks(parser.blocks, parser.elements)
    top_rank = max(ranks, default=None)
    return {
        "texts": texts,
        "standings": ranks,
        "content": _hash(
            "\n".join(text for text, rank in zip(texts, ranks) if rank == top_rank)
        ),
        "subtrees": [
            (digest, first, last, any(in_story[first : last + 1]))
            for digest, first, last in parser.subtrees
        ],
    }


class _OutlineParser(HTMLParser):
    """HTML parser that tracks open elements and handles omitted end tags as a browser does."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self._open = [Element("html")]
        self._open_blocks = self._open[:]
        self._child_hashes: list[list[int]] = [[]]
        self._n_open = Counter()
        self._pending: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and not self._open[-1].unread:
            self._end_text()
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].tag, ())
            and not self._in_opaque_element()
        ):
            self.handle_endtag(self._open_blocks[-1].tag)
        if tag in _VOID_TAGS:
            return
        element = self._open[-1].child(tag, dict(attrs), len(self.blocks))
        is_inline_boilerplate = tag not in _BLOCK_TAGS and element.furniture is not None
        element.unread |= tag in _SKIPPED_TAGS or is_inline_boilerplate
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self._child_hashes.append([])

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br") and not self._open[-1].unread:
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse `<![...>` as a comment, whereas the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page so it isn't emitted as text.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._pop()

    def _in_opaque_element(self) -> bool:
        return self._open[-1].unread and any(self._n_open[tag] for tag in _SKIPPED_TAGS)

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            element = self._open_blocks[-1]
            block_idx = len(self.blocks)
            container = self._open_blocks[-2] if element.tag == "p" else element
            self.blocks.append(
                Block(text, element, container, 2 * self._link_chars > len(text))
            )
            self._child_hashes[-1].append(_hash(f"{element.tag} {text}"))
            self.subtrees.append((self._child_hashes[-1][-1], block_idx, block_idx))
        self._pending, self._link_chars = [], 0

    def _pop(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element is self._open_blocks[-1]:
            if not element.unread:
                self._end_text()
            self._open_blocks.pop()
            self._record_subtree(element, self._child_hashes.pop())
        return element.tag

    def _record_subtree(self, element: Element, hashes: list[int]) -> None:
        """Hash an element from its child hashes. A single-child wrapper reuses the child's hash."""
        element.end = len(self.blocks)
        if len(hashes) > 1:
            hashes = [_hash(f"{element.tag} {hashes}")]
            self.subtrees.append((hashes[0], element.start, element.end - 1))
        if hashes:
            self.elements.append(element)
        if self._child_hashes:
            self._child_hashes[-1] += hashes


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)
