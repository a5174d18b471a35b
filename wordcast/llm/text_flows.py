"""Group the lines of a page into text flows and compute each line's effective length.

A flow is one continuous run of text: the lines of a layout container, excluding nested containers
and boilerplate, which form separate flows. A sliding window over an article therefore skips an
embedded advert, and the advert is kept only if it qualifies on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from wordcast.llm.html_lines import Container, BoilerplateHint, Line, ContentHint

# A line is link-dense if more than this fraction of its characters is inside links.
_LINK_DENSITY_THRESHOLD = 0.7
# Clamp lengths so a one-word paragraph counts as prose and one long line cannot pass as an article.
SHORTEST_PROSE, LONGEST_LINE = 40, 300
_SENTENCE_TERMINATORS = tuple(".!?。！？")
# Weights for a flow that contains an h1, and for a single-line flow not marked as content.
_TITLED, _LONE = 2.0, 0.25


@dataclass(slots=True)
class TextFlow:
    """A flow's line indices and effective lengths. Menu lines appear once per link, at length 0."""

    box: Container
    mark: ContentHint
    furniture: BoilerplateHint | None
    line_nos: list[int] = field(default_factory=list)
    lengths: list[float] = field(default_factory=list)


def build_text_flows(lines: Sequence[Line]) -> list[TextFlow]:
    """Group a page's lines into flows. Menu lines with a content hint add no zero-length gap."""
    flows: dict[tuple, TextFlow] = {}
    for i, (line, container, is_menu) in enumerate(
        zip(lines, _assign_containers(lines), detect_menu_lines(lines), strict=True)
    ):
        if (key := (container, line.mark, line.furniture)) not in flows:
            flows[key] = TextFlow(*key)
        gap = [] if line.mark else [0] * len(line.link_chars)
        lengths = gap if is_menu else [_get_effective_length(line)]
        flows[key].lengths += lengths
        flows[key].line_nos += [i] * len(lengths)
    for flow in flows.values():
        prose_tags = {lines[i].prose for i in flow.line_nos}
        weight = _TITLED if "h1" in prose_tags else 1
        is_content = flow.mark == ContentHint.ARTICLE or flow.mark and any(prose_tags)
        if not is_content and sum(map(bool, flow.lengths)) == 1:
            weight *= _LONE
        flow.lengths = [weight * length for length in flow.lengths]
    return [flow for flow in flows.values() if flow.lengths]


def detect_menu_lines(lines: Sequence[Line]) -> list[bool]:
    """Flag link-dense lines as menu lines, except headings and isolated single links."""
    is_link_dense = [*map(_is_link_dense, lines)]
    is_isolated = [
        len(line.link_chars) == 1 and sum(is_link_dense[max(i - 1, 0) : i + 2]) == 1
        for i, line in enumerate(lines)
    ]
    return [
        is_link_dense[i] and not (line.is_heading or is_isolated[i])
        for i, line in enumerate(lines)
    ]


def compute_boilerplate_weights(
    flows: Sequence[TextFlow], base_hint: BoilerplateHint | None = None
) -> list[float]:
    """Return, for each flow, the product of the weights of its enclosing boilerplate hints.

    `base_hint` and its ancestors are ignored, since they do not distinguish a flow from it.
    """
    weight_cache: dict[BoilerplateHint | None, float] = {None: 1.0}
    while base_hint:
        weight_cache[base_hint], base_hint = 1.0, base_hint.outer
    for flow in flows:
        uncached, hint = [], flow.furniture
        while hint not in weight_cache:
            uncached.append(hint)
            hint = hint.outer
        for hint in reversed(uncached):
            weight_cache[hint] = weight_cache[hint.outer] * hint.weight
    return [weight_cache[flow.furniture] for flow in flows]


def _is_link_dense(line: Line) -> bool:
    return sum(line.link_chars) > _LINK_DENSITY_THRESHOLD * len(line.text)


def _get_effective_length(line: Line) -> int:
    if _is_link_dense(line) and line.mark != ContentHint.ARTICLE:
        return 0
    is_prose = line.mark or line.prose or line.text.endswith(_SENTENCE_TERMINATORS)
    return min(max(len(line.text), SHORTEST_PROSE if is_prose else 0), LONGEST_LINE)


def _assign_containers(lines: Sequence[Line]) -> list[Container]:
    """Return the effective container of each line.

    Consecutive sibling containers with the same tag are merged if they have the same classes, or
    have no class and each wrap a single line. A heading joins the container of the text below it.
    """
    line_counts = Counter(line.box for line in lines)

    def get_signature(line: Line) -> tuple:
        container = line.box
        return (
            container.parent,
            container.name,
            container.classes
            or (line.prose if line_counts[container] == 1 else container),
        )

    merged_into: dict[Container, Container] = {}
    last_line_by_hint: dict[BoilerplateHint | None, Line] = {}
    for line in lines:
        prev_line, last_line_by_hint[line.furniture] = (
            last_line_by_hint.get(line.furniture),
            line,
        )
        if line.box not in merged_into:
            should_merge = prev_line and get_signature(prev_line) == get_signature(line)
            merged_into[line.box] = (
                merged_into[prev_line.box] if should_merge else line.box
            )
    containers = [merged_into[line.box] for line in lines]
    for i in reversed(range(len(lines) - 1)):
        if _is_heading_for(lines[i], lines[i + 1]):
            containers[i] = containers[i + 1]
    return containers


def _is_heading_for(line: Line, next_line: Line) -> bool:
    """Return whether `line` is the heading for `next_line`. A sibling container may have its own."""
    if not line.is_heading or (line.mark, line.furniture) != (
        next_line.mark,
        next_line.furniture,
    ):
        return False
    return not next_line.is_heading or line.box in (next_line.box, next_line.box.parent)
