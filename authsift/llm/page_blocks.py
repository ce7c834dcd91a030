"""Parse an HTML page into visible text blocks annotated with markup metadata."""

import json
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Standard HTML tags, grouped by their effect on text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set(
    "article aside body center details dialog div footer form header html main nav section td".split()
)
TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd dl dt fieldset figcaption figure hr li menu ol p pre summary table th tr "
    "ul".split()
)
BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | TEXT_BLOCK_TAGS
CLOSED_BY_SIBLING = set("dd dt li p td th tr".split())

# Boilerplate indicators: tags, ARIA roles, and words in class names and ids.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# The suffix in a name like 'comment-list' only describes layout. The prefix in 'has-sidebar' marks a modifier.
LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container form item left links list panel posts right section slot "
    "stories thread top unit wrap wrapper".split()
)
MODIFIER_WORDS = set("category has is no show tag topic with without".split())
ADVERT_WORDS = set("ad ads advert advertisement adverts sponsored".split())
# Tags that a class name or id can mark as a container separate from the main text.
BOX_TAGS = (CONTAINER_TAGS | {"dl", "ol", "ul"}) - {"td"}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Semantic tags and ARIA roles set ``kind`` to 'article', 'main', 'header' or 'chrome'.

    Forms, and containers whose class or id identifies them as boilerplate, are 'named'. Any other element with a
    boilerplate word in its class or id is only 'suspect'. All remaining elements have the kind ''.
    """

    tag: str
    kind: str
    parent: "Element | None"
    is_hidden: bool

    @property
    def marks_article(self) -> bool:
        return self.tag == "article" or self.kind in ("article", "main")


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_share: float


@dataclass(frozen=True)
class Page:
    """A parsed page. Parents precede their children in ``elements``, and ``blocks`` are in document order."""

    elements: list[Element]
    blocks: list[Block]

    @classmethod
    def parse(cls, html: str | None) -> "Page":
        parser = _BlockParser()
        parser.feed(html or "")
        parser.close()
        parser.end_block()
        return cls(parser.elements, parser.blocks)

    def saved(self) -> tuple[str, str]:
        """Serialize to text (one block per line) and a JSON layout. Deserializing is far cheaper than reparsing."""
        indices = {element: idx for idx, element in enumerate(self.elements)}
        elements = [
            (elem.tag, elem.kind, indices.get(elem.parent), elem.is_hidden)
            for elem in self.elements
        ]
        blocks = [(indices[block.element], block.link_share) for block in self.blocks]
        return "\n".join(block.text for block in self.blocks), json.dumps(
            [elements, blocks], separators=(",", ":")
        )

    @classmethod
    def restore(cls, text: str, layout: str) -> "Page":
        serialized_elements, serialized_blocks = json.loads(layout)
        elements = []
        for tag, kind, parent_idx, is_hidden in serialized_elements:
            elements.append(
                Element(
                    tag,
                    kind,
                    None if parent_idx is None else elements[parent_idx],
                    is_hidden,
                )
            )
        lines = zip(text.split("\n"), serialized_blocks)
        return cls(
            elements,
            [
                Block(line, elements[idx], link_density)
                for line, (idx, link_density) in lines
            ],
        )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("", "", None, False)
        self.elements, self.blocks = [self.current], []
        self._open = Counter()
        self._parts = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            self.handle_endtag(
                tag if tag in CLOSED_BY_SIBLING and tag == self.current.tag else "p"
            )
        values = dict(attrs)
        kind = _classify_element(
            tag,
            values.get("role") or "",
            values.get("class") or "",
            values.get("id") or "",
        )
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in values
            or bool(_HIDING_STYLE.search(values.get("style") or ""))
        )
        # Hide inline boilerplate now, since it has no block of its own to filter out later.
        is_hidden |= tag not in BLOCK_TAGS and kind in ("chrome", "named")
        self.current = Element(
            tag, kind, self.current, is_hidden or self.current.is_hidden
        )
        self.elements.append(self.current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An unmatched end tag closes no elements."""
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self.current.tag in BLOCK_TAGS:
                self.end_block()
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.current.is_hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse marked sections as comments, as browsers do; the base class would raise on unknown ones."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self.current, min(1.0, self._link_chars / len(text)))
                )
            self._parts, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, role: str, classes: str, element_id: str) -> str:
    role = role.lower()
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return "chrome"
    if "main" in (tag, role):
        return "main"
    names = [] if tag in ("html", "body") else f"{classes} {element_id}".split()
    words = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    head_nouns = set(map(_head_noun, words))
    if tag == "form" or head_nouns & (
        BOILERPLATE_WORDS if tag in BOX_TAGS else ADVERT_WORDS
    ):
        return "named"
    if tag == "header" or (tag in BOX_TAGS and "header" in head_nouns):
        return "header"
    if "article" in (tag, role):
        return "article"
    return (
        "suspect"
        if any(BOILERPLATE_WORDS.intersection(name_words) for name_words in words)
        else ""
    )


def _head_noun(words: list[str]) -> str | None:
    """Return a name's head noun: 'ad' for 'top-ad-box', 'price' for 'share-price', None for 'has-sidebar'."""
    if words and words[0] in MODIFIER_WORDS:
        return None
    return next((word for word in reversed(words) if word not in LAYOUT_WORDS), None)
