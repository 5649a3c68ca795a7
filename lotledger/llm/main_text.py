"""Extract a page's article by text-to-tag ratios (Weninger et al., "CETR: Content Extraction via Tag Ratios", 2010).

Article content has a high text-to-tag ratio, while boilerplate has a low one. Each line's ratio is smoothed over
its neighbours, the lines are split into dense and sparse clusters, and the dense lines determine the content
region. The region is then expanded to the enclosing element so that short article lines are retained.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import lengths_to_offsets
from lotledger.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    LineParser,
)
from lotledger.llm.tasks import Columns, with_computed_columns, as_utf8_text

# Weight multiplier for dense text, applied once for <article> and once for <main> or a container with the headline.
MARKED_BONUS = 8


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text``, the article extracted from each page's ``html``, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    excluded. Character references are decoded, and whitespace within and between blocks is collapsed to one space.
    ``sigma`` is the standard deviation of the smoothing kernel, in lines. If regions tie, the first is selected.

    Pages are parsed in full, even if the markup is malformed. A page that is null, empty or has no article yields
    an empty string. Duplicate rows get the same text, existing columns are preserved unless an output column
    replaces them, and empty input gives empty output.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        return [[main_text(html.as_py(), sigma) for html in htmls]]

    return with_computed_columns(
        pages, as_utf8_text("html"), extract_batch, "text string"
    ).withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    page = LineParser(html)
    lines = page.lines
    non_link_chars = np.array(
        [len(line.text) - line.linked for line in lines], np.int64
    )
    _propagate_boilerplate(page.elements, non_link_chars)
    non_link_chars[[line.block.furniture for line in lines]] = 0
    if not non_link_chars.any():
        return ""
    # Take square roots so that a single very long paragraph cannot form the dense cluster on its own.
    ratios = np.sqrt(non_link_chars / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = cluster_threshold(smoothed)
    is_dense = (np.maximum(smoothed, ratios) >= threshold) & (non_link_chars > 0)
    start, end = _find_content_range(
        page, non_link_chars * is_dense, ratios >= threshold
    )
    return " ".join(
        line.text
        for line in lines[start:end]
        if not line.block.furniture and not _is_link_list(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian moving average with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means boundary for k=2. The sparse centroid is fixed at zero, so a page can be all content."""
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _propagate_boilerplate(elements: list[Element], non_link_chars: np.ndarray) -> None:
    """Propagate the boilerplate flag (``furniture``) from each element to its descendants.

    An element containing the headline has its own flag cleared if it wraps most of the page's text or is a
    direct child of an ``<article>``.
    """
    char_offsets = lengths_to_offsets(non_link_chars).tolist()
    for element in reversed(elements[1:]):
        element.parent.has_headline |= element.has_headline
    for element in elements[1:]:
        wraps_page = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
            and element.end - element.first > 1
        )
        is_exempt = element.has_headline and (
            wraps_page or element.parent.tag == "article"
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not is_exempt
        )


def _find_content_range(
    page: LineParser, dense_chars: np.ndarray, is_dense_unsmoothed: np.ndarray
) -> tuple[int, int]:
    """Return the line range around the container with the highest weighted amount of dense text.

    A line belongs to its enclosing article, or else to the nearest multi-line container. Sibling containers with
    the same tag and class are grouped together, since adverts often split an article into such parts.
    """
    root, lines = page.elements[0], page.lines
    containers = {root: root}
    for element in page.elements[1:]:
        parent_container = containers[element.parent]
        is_multiline_container = (
            element.tag in CONTAINER_TAGS and element.end - element.first > 1
        )
        starts_container = parent_container.tag != "article" and (
            is_multiline_container or element.tag in ("article", "main")
        )
        containers[element] = element if starts_container else parent_container

    def get_group_key(container: Element) -> object:
        return (
            (container.parent, container.tag, container.style)
            if container.style
            else container
        )

    weights = Counter()
    headline_containers = {
        containers[line.block] for line in lines if line.block.tag == "h1"
    } - {root}
    for index in np.flatnonzero(dense_chars).tolist():
        container = containers[lines[index].block]
        n_signals = (container.tag == "article") + (
            container.tag == "main" or container in headline_containers
        )
        weights[get_group_key(container)] += (
            dense_chars[index] * MARKED_BONUS**n_signals
        )
    best_group = max(weights, key=weights.get)

    if best_group is root:
        # Without a container, only the ratios indicate where the article ends, so extend it over paragraphs only.
        core_indices = np.flatnonzero(
            is_dense_unsmoothed if is_dense_unsmoothed.any() else dense_chars
        )
        core_indices = [
            index
            for index in core_indices.tolist()
            if containers[lines[index].block] is root
        ] or core_indices
        start = core_indices[0]
        end = core_indices[-1] + 1
        leading_tags = {"p", *HEADING_TAGS}
        while (
            end < len(lines)
            and lines[end].block.tag == "p"
            and containers[lines[end].block] is root
        ):
            end += 1
    else:
        parts = [
            container
            for container in set(containers.values())
            if get_group_key(container) == best_group
        ]
        start = min(part.first for part in parts)
        end = max(part.end for part in parts)
        leading_tags = HEADING_TAGS
        if any(part.has_headline for part in parts):
            return start, end
    while (
        start
        and lines[start - 1].block.tag in leading_tags
        and lines[start].block.tag != "h1"
    ):
        start -= 1
    return start, end


def _is_link_list(line: Line) -> bool:
    return (
        line.linked > 0.7 * len(line.text)
        and line.block.tag != "p"
        and line.block.tag not in HEADING_TAGS
    )
