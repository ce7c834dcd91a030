"""Build compact, associatively mergeable outlines of XML fragments and find safe split points.

A fragment from the middle of a file may start inside a comment, tag or quoted value. For each initial lexer state, an
outline records the final state and the unmatched tags. Only a few characters at each end are kept as text, because a
delimiter could span the boundary. Outlines validate nesting only; everything else is left to the strict parser.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import pairwise
from typing import NamedTuple

CONTENT, COMMENT, CDATA, INSTRUCTION, IN_TAG, IN_DOUBLE_QUOTES, IN_SINGLE_QUOTES = (
    STATES
) = range(7)
OPENING_DELIMITERS = {
    CONTENT: "",
    COMMENT: "<!--",
    CDATA: "<![CDATA[",
    INSTRUCTION: "<?continued ",
}
CLOSING_DELIMITERS = {
    CONTENT: "",
    COMMENT: "-->",
    CDATA: "]]>",
    INSTRUCTION: "?>",
    IN_DOUBLE_QUOTES: '"',
    IN_SINGLE_QUOTES: "'",
}
SUBSET_END = "]>"

# Maximum number of characters by which a delimiter can extend past a boundary.
DELIMITER_OVERLAP = len("<![CDATA[") - 1
# Lexer states converge quickly, so chunks are scanned in blocks of this size, once per distinct remaining state.
STRETCH = 1 << 15
# Longer tags are truncated to their two ends, joined by a character illegal in XML. Their elements are never split.
LONGEST_TAG = 1 << 16
MAX_NAME_LENGTH = 256
TRUNCATION_MARKER = "\0"
# Maximum combined length of the start tags and declarations open at any position in a file.
MAX_OPEN_MARKUP_LENGTH = 1 << 20
# Minimum offset into a comment or text run for a split, which keeps names and XML declarations intact.
QUIET_RUN = 256

SUMMARY_SCHEMA = (
    "struct<head: string, tail: string, outlines: array<struct<state: int, rest_of_tag: string, "
    "tags: array<string>, pending: string, has_element: boolean, problem: string>>>"
)

_DELIMITER = re.compile(r"(?=(<!--|<!\[CDATA\[|<\?|-->|]]>|\?>|(?<!-)--))")
_TAG_BODY = re.compile(r"""(?:[^>\["']++|"[^"]*+"|'[^']*+')*+""")
_NAME = re.compile(r"</?([^\s/>]*)")
_MARKUP = re.compile(
    r"""<(?:(!--)|(!\[CDATA\[)|(\?)
    |(?P<event>Event(?=[\s>])(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+(?<!/)>
        (?:[^<]++|<(?![!?]|/?Event[\s/>]))*+</Event\s*+>))?""",
    re.VERBOSE,
)


@dataclass
class Outline:
    """The result of scanning an XML fragment from one initial lexer state.

    If the fragment starts inside a tag, ``rest_of_tag`` holds the remainder of that tag. ``pending`` is the incomplete
    trailing tag, or None until the leading tag ends. ``tags`` holds the declarations and unmatched tags between them.
    """

    state: int
    rest_of_tag: str = ""
    tags: list[str] = field(default_factory=list)
    pending: str | None = ""
    has_element: bool = False
    problem: str | None = None

    @classmethod
    def entering(cls, state: int) -> "Outline":
        return cls(state, pending=None if state >= IN_TAG else "")

    def walk(self, text: str, pos: int, end: int) -> Iterator[int]:
        """Scan up to ``end``, yielding candidate split offsets between markup tokens or within long text runs."""
        while not self.problem:
            if self.state >= IN_TAG:
                pos = self._read_tag(text, pos, end)
                if self.state != CONTENT:
                    return
            elif self.state != CONTENT:
                if (
                    close_pos := text.find(CLOSING_DELIMITERS[self.state], pos, end)
                ) < 0:
                    break
                self.state, pos = CONTENT, close_pos + len(
                    CLOSING_DELIMITERS[self.state]
                )
            markup = _MARKUP.search(text, pos, end)
            if (
                not self.has_element
                and text.find("]", pos, markup.start() if markup else end) >= 0
            ):
                self._take(SUBSET_END)
            if not markup:
                # Never split inside an entity or character reference.
                end = (
                    ref_start
                    if (ref_start := text.rfind("&", pos, end))
                    > text.rfind(";", pos, end)
                    else end
                )
                break
            if self.has_element:
                yield markup.start()
            if markup["event"]:
                self.has_element, pos = True, markup.end()
            else:
                self.state, pos = (
                    (markup.lastindex, markup.end())
                    if markup.lastindex
                    else (IN_TAG, markup.start())
                )
        if end - pos >= QUIET_RUN and (
            self.state != CONTENT or self.has_element or not self.tags
        ):
            yield end

    def read(self, text: str, start: int, end: int) -> "Outline":
        for _ in self.walk(text, start, end):
            pass
        return self._checked()

    def then(self, other: "Outline") -> "Outline":
        """Merge with the next fragment's outline, which must start in this outline's final state."""
        merged = replace(self, tags=list(self.tags))
        if merged.state >= IN_TAG:
            merged._continue_tag(
                other.rest_of_tag, is_complete=other.pending is not None
            )
        for tag in other.tags:
            merged._take(tag)
        if other.pending is not None:
            merged.pending = other.pending
        merged.state, merged.problem = other.state, merged.problem or other.problem
        merged.has_element |= other.has_element
        return merged._checked()

    def _read_tag(self, text: str, start: int, end: int) -> int:
        pos = (
            start
            if self.state == IN_TAG
            else text.find(CLOSING_DELIMITERS[self.state], start, end) + 1
        )
        if pos > 0 or self.state == IN_TAG:
            pos = _TAG_BODY.match(text, pos, end).end()
            next_char = text[pos] if pos < end else ""
            self.state = {"": IN_TAG, '"': IN_DOUBLE_QUOTES, "'": IN_SINGLE_QUOTES}.get(
                next_char, CONTENT
            )
        pos = pos + 1 if self.state == CONTENT else end
        self._continue_tag(text[start:pos], is_complete=self.state == CONTENT)
        return pos

    def _continue_tag(self, text: str, is_complete: bool) -> None:
        if self.pending is None:
            self.rest_of_tag = _truncate_tag(self.rest_of_tag + text)
        elif is_complete:
            self._take(_truncate_tag(self.pending + text))
        else:
            self.pending = _truncate_tag(self.pending + text)
        if is_complete:
            self.pending = ""

    def _take(self, tag: str) -> None:
        last_tag = self.tags[-1] if self.tags else ""
        if tag == SUBSET_END:
            self.tags += [tag] * (not self.has_element and last_tag != tag)
        elif tag.startswith("<!"):
            self.tags.append(tag)
            self._fail_if(self.has_element, "misplaced declaration")
        else:
            self.has_element = True
            self._fail_if("<" in tag[1:] or tag.endswith("["), "unclosed tag")
            if tag.startswith("</") and _is_start_tag(last_tag):
                self._fail_if(
                    _get_tag_name(self.tags.pop())[:MAX_NAME_LENGTH]
                    != _get_tag_name(tag)[:MAX_NAME_LENGTH],
                    "mismatched tag",
                )
            elif not tag.endswith("/>"):
                self.tags.append(tag)

    def _checked(self) -> "Outline":
        self._fail_if(
            sum(map(len, self.tags)) > MAX_OPEN_MARKUP_LENGTH,
            "too much markup is open at once",
        )
        return Outline(CONTENT, problem=self.problem) if self.problem else self

    def _fail_if(self, condition: bool, problem: str) -> None:
        self.problem = self.problem or (problem if condition else None)


class SplitPoint(NamedTuple):
    """A split at offset ``place``, with the markup that makes each side a standalone document.

    Append ``closing`` to the text before the split and prepend ``opening`` to the text after it.
    """

    place: int
    closing: str
    opening: str


INITIAL_SUMMARY = {
    "head": "",
    "tail": "",
    "outlines": [vars(Outline.entering(CONTENT))],
}


def summarize(text: str) -> dict:
    """Summarize a chunk as a ``SUMMARY_SCHEMA`` dict. A very short chunk is stored entirely in ``head``."""
    if "\0" in text:
        return _build_summary(
            "",
            [Outline(CONTENT, problem="NUL or bytes that are not in its encoding")]
            * len(STATES),
            "",
        )
    start = _find_first_boundary(text, DELIMITER_OVERLAP)
    end = _find_last_boundary(text)
    if start is None:
        return _build_summary(text, [], "")
    return _build_summary(
        text[:start],
        _advance_outlines(list(map(Outline.entering, STATES)), text, start, end),
        text[end:],
    )


def merge_summaries(left: dict, right: dict) -> dict:
    """Merge the summaries of two adjacent fragments. ``left`` may cover only a subset of the initial states."""
    if not left["outlines"] and not right["outlines"]:
        return summarize(left["head"] + right["head"])
    if left["outlines"]:
        head, outlines, boundary_text, start = (
            left["head"],
            _deserialize_outlines(left),
            left["tail"] + right["head"],
            0,
        )
    else:
        boundary_text = left["head"] + right["head"]
        start = _find_first_boundary(boundary_text, DELIMITER_OVERLAP) or len(
            boundary_text
        )
        head, outlines = boundary_text[:start], list(map(Outline.entering, STATES))
    if not right["outlines"]:
        end = _find_last_boundary(boundary_text)
        return _build_summary(
            head,
            _advance_outlines(outlines, boundary_text, start, end),
            boundary_text[end:],
        )
    right_outlines = _deserialize_outlines(right)
    outlines = [
        outline.then(right_outlines[outline.state])
        for outline in _advance_outlines(
            outlines, boundary_text, start, len(boundary_text)
        )
    ]
    return _build_summary(head, outlines, right["tail"])


def find_nesting_error(file_summary: dict) -> str | None:
    """Return a file's nesting error, if any, given its summary merged onto ``INITIAL_SUMMARY``."""
    outline = _deserialize_outlines(file_summary)[0].read(
        file_summary["tail"], 0, len(file_summary["tail"])
    )
    is_complete = (
        outline.state == CONTENT
        and outline.has_element
        and not any(map(_is_element_tag, outline.tags))
    )
    return outline.problem or (None if is_complete else "the document is incomplete")


def find_outermost_split_points(
    before: dict, text: str
) -> tuple[SplitPoint, SplitPoint] | None:
    """Return a chunk's first and last split points outside any event, given the summary of the preceding text."""
    context = _deserialize_outlines(before)[0]
    chunk_offset = len(before["tail"])
    first = None
    last = None
    text = before["tail"] + text
    unsplittable_depth = None
    for pos in context.walk(text, 0, _find_last_boundary(text)):
        # Inside an unsplittable element, skip rechecking the tag stack until the element closes.
        if unsplittable_depth is None or len(context.tags) <= unsplittable_depth:
            unsplittable_depth = next(
                (
                    depth
                    for depth, tag in enumerate(context.tags)
                    if _is_unsplittable(tag)
                ),
                None,
            )
        if unsplittable_depth is None and pos >= chunk_offset and not context.problem:
            last = pos - chunk_offset, replace(context, tags=list(context.tags))
            first = first or last
    return (_cut(*first), _cut(*last)) if first else None


def _cut(pos: int, context: Outline) -> SplitPoint:
    open_tags = list(filter(_is_start_tag, context.tags))
    opening = "".join(context.tags)
    closing = "".join(f"</{_get_tag_name(tag)}>" for tag in reversed(open_tags))
    if not context.has_element:
        in_dtd_subset = (
            any(tag.endswith("[") for tag in context.tags)
            and SUBSET_END not in context.tags
        )
        closing = SUBSET_END * in_dtd_subset + "<ahead/>"
    elif not open_tags:
        opening += "<ended/>"
    return SplitPoint(
        pos,
        f" {CLOSING_DELIMITERS[context.state]}{closing}",
        f" {opening}{OPENING_DELIMITERS[context.state]}",
    )


def _advance_outlines(
    outlines: list[Outline], text: str, start: int, end: int
) -> list[Outline]:
    @cache
    def scan_block(state: int, block_start: int, block_end: int) -> Outline:
        return Outline.entering(state).read(text, block_start, block_end)

    boundaries = [
        _find_first_boundary(text, pos)
        for pos in range(start + STRETCH, end - STRETCH, STRETCH)
    ]
    for block_start, block_end in pairwise([start, *boundaries, end]):
        outlines = [
            (
                outline
                if outline.problem
                else outline.then(scan_block(outline.state, block_start, block_end))
            )
            for outline in outlines
        ]
    return outlines


def _find_first_boundary(text: str, start: int) -> int | None:
    return next(
        (
            pos
            for pos in range(start, len(text) - DELIMITER_OVERLAP + 1)
            if _is_safe_boundary(text, pos)
        ),
        None,
    )


def _find_last_boundary(text: str) -> int:
    return next(
        (
            pos
            for pos in range(len(text) - DELIMITER_OVERLAP, 0, -1)
            if _is_safe_boundary(text, pos)
        ),
        0,
    )


def _is_safe_boundary(text: str, pos: int) -> bool:
    matches = _DELIMITER.finditer(
        text, max(pos - DELIMITER_OVERLAP, 0), pos + DELIMITER_OVERLAP
    )
    return not any(match.start(1) < pos < match.end(1) for match in matches)


def _build_summary(head: str, outlines: list[Outline], tail: str) -> dict:
    return {"head": head, "tail": tail, "outlines": list(map(vars, outlines))}


def _deserialize_outlines(summary: dict) -> list[Outline]:
    return [
        Outline(**fields | {"tags": list(fields["tags"])})
        for fields in summary["outlines"]
    ]


def _truncate_tag(tag: str) -> str:
    if len(tag) <= LONGEST_TAG and TRUNCATION_MARKER not in tag:
        return tag
    return (
        tag[: 2 * MAX_NAME_LENGTH]
        + TRUNCATION_MARKER
        + "<" * ("<" in tag[1:])
        + tag[-2:]
    )


def _get_tag_name(tag: str) -> str:
    return _NAME.match(tag)[1]


def _is_element_tag(tag: str) -> bool:
    return tag.startswith("<") and not tag.startswith("<!")


def _is_start_tag(tag: str) -> bool:
    return _is_element_tag(tag) and not tag.startswith("</")


def _is_unsplittable(tag: str) -> bool:
    return TRUNCATION_MARKER in tag or (
        _is_start_tag(tag) and _get_tag_name(tag).rpartition(":")[2] == "Event"
    )
