"""Classify a page's text blocks as article content or boilerplate using only its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Block ranks, from least likely (boilerplate) to most likely to be the main content.
FURNITURE, UNMARKED, MAIN, ARTICLE, HEADLINED = range(5)

# Tags, ARIA roles, class or id names and captions that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAME = re.compile(
    r"(?<!\S)(?:(?:site|page|main|top|bottom|left|right|inline|user|reader|post|article)[-_]?)?"
    r"(?:ads?|advert\w*|banner|bread-?crumbs?|comments?|consent|cookies?|footer|(header)"
    r"|mast-?head|menu|modal|nav|navbar|navigation|news-?letter|notice|pop-?up|promo|related"
    r"|replies|share|side-?bar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
_BOILERPLATE_CAPTION = re.compile(
    r"(?i)(\d+ )?((reader )?comments?|replies|related( \w+)?)[ :(\d)]*"
)
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(eq=False)
class Element:
    """An HTML element with its region, boilerplate type (`furniture`) and blocks `[start, end)`."""

    tag: str
    classes: str | None = None
    region: int = UNMARKED
    furniture: str | None = None
    unread: bool = False
    is_code: bool = False
    start: int = 0
    end: int = 0

    def child(
        self, tag: str, attributes: dict[str, str | None], start: int
    ) -> "Element":
        classes = attributes.get("class")
        role = attributes.get("role")
        child = Element(tag, classes, self.region, unread=self.unread, start=start)
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            child.region = ARTICLE
        elif "main" in (tag, role):
            child.region = max(self.region, MAIN)
        if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
            child.furniture = tag
        child.is_code = self.is_code or tag in ("pre", "code")
        if attributes and tag not in ("html", "body", "main", "h1"):
            # In a code block, a span with class "comment" is syntax highlighting, not boilerplate.
            if not (self.is_code and tag == "span"):
                boilerplate_type = _classify_boilerplate_by_name(
                    tag, classes or "", attributes.get("id") or ""
                )
                child.furniture = child.furniture or boilerplate_type
            style = (attributes.get("style") or "").replace(" ", "").lower()
            child.unread |= "hidden" in attributes or "display:none" in style
        return child


class Block(NamedTuple):
    """A text block with its element, its paragraph container and whether it is mostly link text."""

    text: str
    element: Element
    container: Element
    is_links: bool

    @property
    def is_headline(self) -> bool:
        return self.element.tag == "h1"


def rank_blocks(
    blocks: list[Block], elements: list[Element]
) -> tuple[list[int], list[bool]]:
    """Return each block's rank and whether it is part of the article.

    `elements` must list children before their parents.
    """
    ranks = _rank_by_markup(blocks, elements)
    top_rank = max([UNMARKED, *ranks])
    text_lengths = Counter()
    for block, rank in zip(blocks, ranks):
        if rank == top_rank and not block.is_links and not block.is_headline:
            text_lengths[block.container] += len(block.text)
    densest = max(
        text_lengths, key=text_lengths.get, default=Element("none", region=top_rank)
    )
    for i in _find_headline_blocks(blocks, ranks, elements, densest):
        if ranks[i] == top_rank or (ranks[i] != FURNITURE and blocks[i].is_headline):
            ranks[i] = HEADLINED

    top_rank = max([UNMARKED, *ranks])
    body = (
        range(len(blocks))
        if densest.region > UNMARKED
        else range(densest.start, densest.end)
    )
    in_story = [
        rank == top_rank and (i in body or blocks[i].is_headline)
        for i, rank in enumerate(ranks)
    ]
    menu_mask = [
        block.is_links and not is_content for block, is_content in zip(blocks, in_story)
    ]
    return [
        FURNITURE if is_menu else rank for is_menu, rank in zip(menu_mask, ranks)
    ], in_story


def _classify_boilerplate_by_name(
    tag: str, classes: str, element_id: str
) -> str | None:
    """Return the boilerplate type implied by a class or id such as "ad-slot" or "adSlot", if any."""
    # Heading ids are often slugs of the heading text, so ignore ones like "social-history".
    if tag in _SUBHEADINGS and not _BOILERPLATE_NAME.fullmatch(element_id):
        element_id = ""
    match = _BOILERPLATE_NAME.search(
        _CAMEL_CASE_BOUNDARY.sub("-", f"{classes} {element_id}").lower()
    )
    return match and (match[1] or "named")


def _rank_by_markup(blocks: list[Block], elements: list[Element]) -> list[int]:
    """Rank each block by its region, or as boilerplate if it is inside a boilerplate element."""
    ranks = [block.element.region for block in blocks]
    n_headlines = [
        0,
        *accumulate(block.is_headline and not block.is_links for block in blocks),
    ]
    n_in_main = [0, *accumulate(rank == MAIN for rank in ranks)]
    captions = {
        i
        for i, block in enumerate(blocks)
        if block.element.tag in _SUBHEADINGS
        and _BOILERPLATE_CAPTION.fullmatch(block.text)
    }
    for element in elements:
        start = element.start
        end = element.end
        boilerplate_type = element.furniture
        if start in captions and end > start + 1:
            captions.remove(start)
            boilerplate_type = boilerplate_type or "named"
        # Some sites wrap the whole page in a form, or in an element named like "sidebar-layout".
        is_wrapper = n_headlines[start] < n_headlines[end] or (
            element.region == UNMARKED and n_in_main[start] < n_in_main[end]
        )
        if boilerplate_type and not (
            is_wrapper and boilerplate_type in ("form", "named")
        ):
            is_content_header = boilerplate_type == "header" and element.region >= MAIN
            for i in range(start, end):
                if not (is_content_header and blocks[i].is_headline):
                    ranks[i] = FURNITURE
    return ranks


def _find_headline_blocks(
    blocks: list[Block], ranks: list[int], elements: list[Element], densest: Element
) -> range:
    """Return the block range for the page's headline; empty unless there is exactly one headline.

    Use the enclosing `article` if there is one. Otherwise, the range extends to the end of the
    lowest common ancestor of the headline and the container with the most text, or of later
    elements with the same class, which are treated as continuations.
    """
    candidates = {b.element for b, rank in zip(blocks, ranks) if rank != FURNITURE}
    headlines = [element for element in candidates if element.tag == "h1"]
    if len(headlines) != 1:
        return range(0)
    (headline,) = headlines
    ancestors = [
        e for e in elements if e.start <= headline.start and headline.end <= e.end
    ]
    if articles := [element for element in ancestors if element.tag == "article"]:
        return range(articles[-1].start, articles[-1].end)
    if densest.region > UNMARKED:
        return range(len(blocks))
    common_ancestor = next(
        e for e in ancestors if e.start <= densest.start and densest.end <= e.end
    )
    sections = [
        e
        for e in elements
        if e is common_ancestor or (e.classes and e.classes == common_ancestor.classes)
    ]
    return range(
        min(headline.start, densest.start), max(section.end for section in sections)
    )
