"""Extract the main content of a web page based on the text density of its lines.

Stripping the markup yields one line per block of visible text. Line lengths are summed over a
sliding window within each text flow. The page's peak sum determines a high (surge) and a low (dive)
threshold. Text is kept around each point where the sums reach the high threshold, extending in
both directions until they drop to the low one.

Tags and class names never remove a line. They only weight its length and, once the peak is found,
only where they differ from those of the peak. A misleading class name around the whole article
therefore has no effect, and a page without such hints is handled by text density alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from wordcast.llm.batches import with_text_columns
from wordcast.llm.html_lines import ContentHint, parse_html_lines
from wordcast.llm.text_flows import (
    TextFlow,
    build_text_flows,
    detect_menu_lines,
    compute_boilerplate_weights,
)

# Weights used in the peak search, by how explicitly the markup identifies the text as content.
_CONTENT_HINT_WEIGHTS = {
    ContentHint.NONE: 1,
    ContentHint.MAIN: 2,
    ContentHint.ARTICLE: 4,
}
# Once the peak is found, text with a weaker content hint than the peak gets this weight.
_WEAKER_HINT_WEIGHT = 0.05
# A page has no content if all its flows have boilerplate hints and weighted sums below this value.
_MIN_HINTED_PEAK = 20


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size in lines, and high (surge) and low (dive) thresholds as fractions of the peak."""

    window: int = 3
    surge_share: float = 1 / 3
    dive_share: float = 0.1

    def main_text(self, html: str) -> str:
        """Return the lines in the page's dense spans, joined by newlines.

        Lines between two spans are also kept, unless they are menus or are down-weighted. If the
        peak is in a named section of an article, the article's own text is thresholded against
        its own peak.
        """
        lines = parse_html_lines(html)
        flows = build_text_flows(lines)
        if not (peak_flow := self._leader(flows)):
            return ""
        peak, selected, full_weight_lines = max(self.sums(peak_flow.lengths)), set(), []
        for flow, weight in zip(
            flows, compute_boilerplate_weights(flows, peak_flow.furniture), strict=True
        ):
            weight *= _WEAKER_HINT_WEIGHT if flow.mark < peak_flow.mark else 1
            in_peak_container = weight == 1 and flow.mark and flow.box is peak_flow.box
            lengths = [weight * length for length in flow.lengths]
            for span in self.stretches(lengths, None if in_peak_container else peak):
                selected.update(flow.line_nos[i] for i in span)
            full_weight_lines += flow.line_nos if weight == 1 else []
        content_range = range(min(selected), max(selected))
        is_menu = detect_menu_lines(lines)
        selected.update(
            i for i in full_weight_lines if i in content_range and not is_menu[i]
        )
        return "\n".join(lines[i].text for i in sorted(selected))

    def sums(self, lengths: Sequence[float]) -> list[float]:
        """Return the sliding window sums. Input shorter than the window gives a single sum."""
        starts = range(max(len(lengths) - self.window, 0) + 1)
        return [sum(lengths[start : start + self.window]) for start in starts]

    def stretches(
        self, lengths: Sequence[float], peak: float | None = None
    ) -> Iterator[list[int]]:
        """Yield the indices of nonzero-length lines in each span that reaches the high threshold.

        Spans are split at boundary lines: lines in a window at or below the low threshold whose
        own length, scaled to the window size, is also at or below it.
        """
        sums = self.sums(lengths)
        high, low = (
            fraction * (peak or max(sums))
            for fraction in (self.surge_share, self.dive_share)
        )

        def is_boundary(i: int) -> bool:
            overlapping_sums = sums[max(i - self.window + 1, 0) : i + 1]
            return lengths[i] * self.window <= low and min(overlapping_sums) <= low

        for is_gap, group in groupby(range(len(lengths)), is_boundary):
            span = list(group)
            if not is_gap and max(self.sums([lengths[i] for i in span])) >= high:
                yield [i for i in span if lengths[i]]

    def _leader(self, flows: Sequence[TextFlow]) -> TextFlow | None:
        """Return the first flow with the highest weighted sum, or None if there is no content."""
        best_flow, best_score = None, 0.0
        for flow, weight in zip(flows, compute_boilerplate_weights(flows), strict=True):
            score = (
                max(self.sums(flow.lengths)) * weight * _CONTENT_HINT_WEIGHTS[flow.mark]
            )
            if score > best_score and (weight == 1 or score >= _MIN_HINTED_PEAK):
                best_flow, best_score = flow, score
        return best_flow


DEFAULT_BLOCK_CONFIG = LineBlockConfig()


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    config: LineBlockConfig = DEFAULT_BLOCK_CONFIG,
) -> DataFrame:
    """Add `text`: the main content blocks in page order, one per line, with whitespace collapsed.

    Character references are decoded, and pages and blocks are never truncated. Null or empty HTML,
    or a page with only boilerplate, gives an empty string. All rows are kept, including duplicates.
    An existing `text` column is overwritten, and empty input gives empty output.
    """
    return with_text_columns(
        pages,
        html_col,
        "text string",
        lambda html: [[*map(config.main_text, html.to_pylist())]],
    )
