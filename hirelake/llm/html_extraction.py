"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's ratio of non-link characters to tags is smoothed with a Gaussian kernel, and the
smoothed ratios are split into a dense and a sparse cluster. The dense lines determine the content
regions. Regions are extracted whole, so the threshold does not drop their headings and one-word
paragraphs.
"""

from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import map_texts
from hirelake.llm.corpus import sanitize_text
from hirelake.llm.html_lines import ARTICLE_TAGS, Element, Line, parse_html_lines

SIGMA_LINES = 1.0
GAUSSIAN_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA_LINES) ** 2)
# A dense line's raw ratio must be at least this fraction of its smoothed ratio.
SELF_WEIGHT = 0.5
# An unrelated region also counts as content if it reaches this fraction of the top region's score.
RUNNER_UP_RATIO = 0.6
# If an <article> with the title reaches this fraction of the top score, only articles are eligible.
MIN_ARTICLE_RATIO = 0.4
# A line with less than this fraction of its text outside links is treated as a link list.
MIN_PROSE_RATIO = 0.25


def extract_pages(pages_df: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each (page_id, url, html) row, without a shuffle.

    Null pages and pages without an article yield empty text. Malformed markup is parsed roughly as
    a browser would parse it. Null ids, null URLs and duplicate rows are preserved, other columns
    are ignored, and an empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = pa.array(map(main_text, batch["text"].to_pylist()), pa.string())
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    columns = (
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    html_df = pages_df.select(*columns).toDF("page_id", "url", "text")
    extracted_df = map_texts(
        html_df, extract_batch, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the text of a page's content regions in document order, one block per line."""
    lines = parse_html_lines(html)
    if not any(line.prose for line in lines):
        return ""
    ratios = np.array([line.prose / max(line.tags, 1) for line in lines])
    # Paragraph lengths differ by orders of magnitude, so they are clustered on a log scale.
    log_ratios = np.log1p(gaussian_smooth(ratios))
    # Smoothing also inflates short lines next to an article; these must not select a region.
    dense_mask = (log_ratios >= two_means_threshold(log_ratios)) & (
        ratios >= SELF_WEIGHT * gaussian_smooth(ratios)
    )
    regions = _select_content_regions(lines, dense_mask)
    return "\n".join(
        line.text for line in _drop_link_lists(_get_region_lines(regions, lines))
    )


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalized at the edges."""
    radius = len(GAUSSIAN_KERNEL) // 2
    weighted_sums = np.convolve(values, GAUSSIAN_KERNEL)
    weights = np.convolve(np.ones(len(values)), GAUSSIAN_KERNEL)
    return (weighted_sums / weights)[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split with the least squared error."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[separation.argmax() + 1]


def _select_content_regions(lines: list[Line], dense_mask: np.ndarray) -> set[Element]:
    """Select the region with the most prose in dense lines, its continuations and runners-up."""
    dense_chars = Counter()
    total_chars = Counter()
    block_counts = Counter()
    for line, is_dense in zip(lines, dense_mask):
        total_chars[line.region] += line.prose
        dense_chars[line.region] += line.prose * int(is_dense)
        block_counts[line.region] += bool(line.text)

    def get_top_region(choices: Iterable[Element]) -> Element | None:
        return max(
            choices,
            key=lambda region: (dense_chars[region], total_chars[region]),
            default=None,
        )

    regions = list(+total_chars)
    titled_regions = _find_titled_regions(lines)
    candidates = _drop_repeated_regions(regions, lines, dense_mask) or regions
    best = get_top_region(candidates)
    articles = [region for region in candidates if region.tag == "article"]
    titled_article = get_top_region(
        region for region in articles if region in titled_regions
    )
    is_comparable = (
        titled_article
        and dense_chars[titled_article] >= MIN_ARTICLE_RATIO * dense_chars[best]
    )
    if is_comparable and all(region.tag == "article" for region in titled_regions):
        candidates, best = articles, get_top_region(articles)
    top_regions = {
        region
        for region in candidates
        if dense_chars[region] >= max(RUNNER_UP_RATIO * dense_chars[best], 1)
    }
    content = top_regions | _find_continuation_regions(
        best, regions, dense_chars, block_counts
    )

    # A teaser or comment can be an <article> too, and must not displace the text under the title.
    if articles and best not in titled_regions:
        is_titled = _build_containment_check(titled_regions)
        best_titled = get_top_region(
            region for region in candidates if region is not best and is_titled(region)
        )
        if dense_chars[best_titled] and "article" in (best.tag, best_titled.tag):
            content |= _find_continuation_regions(
                best_titled, regions, dense_chars, block_counts
            )
    return content


def _find_continuation_regions(
    anchor: Element, regions: list[Element], dense_chars: Counter, block_counts: Counter
) -> set[Element]:
    """Return ``anchor`` and the regions with the same tag and classes that continue its text."""
    similar = [
        region
        for region in regions
        if _get_region_signature(region) == _get_region_signature(anchor)
    ]
    siblings = [
        region for region in similar if region.outer_region is anchor.outer_region
    ]
    parts = {
        region
        for region in (similar if anchor.classes else siblings)
        if dense_chars[region]
    }
    # If each paragraph has its own container, the short paragraphs are part of the text too.
    if len(parts) > 1 and all(block_counts[part] == 1 for part in parts):
        parts.update(
            siblings if anchor.classes or anchor.outer_region.tag != "body" else ()
        )
    return {anchor} | parts


def _find_titled_regions(lines: list[Line]) -> set[Element]:
    return {line.region for line in lines if line.block == "h1" and line.text}


def _get_region_signature(region: Element) -> tuple[str, str]:
    return region.tag, region.classes


def _drop_repeated_regions(
    regions: list[Element], lines: list[Line], dense_mask: np.ndarray
) -> list[Element]:
    """Drop repeated containers, such as comments and teasers, outside the titled region."""
    titled_regions = _find_titled_regions(lines)
    if len(titled_regions) != 1:
        return regions
    is_titled = _build_containment_check(titled_regions)
    dense_regions = [
        line.region
        for line, is_dense in zip(lines, dense_mask)
        if is_dense and not line.is_heading
    ]
    # A title with one paragraph may just be the intro to an article split across containers.
    if sum(map(is_titled, dense_regions)) < 2 and titled_regions.pop().tag != "article":
        return regions
    signature_counts = Counter(
        _get_region_signature(region)
        for region in set(dense_regions)
        if not is_titled(region)
    )
    return [
        region
        for region in regions
        if is_titled(region) or signature_counts[_get_region_signature(region)] < 2
    ]


def _build_containment_check(
    regions: Iterable[Element | None],
) -> Callable[[Element], bool]:
    """Return a memoized predicate for whether a region is one of ``regions`` or nested in one."""
    cache: dict[Element | None, bool] = dict.fromkeys(regions, True) | {None: False}

    def is_inside(region: Element) -> bool:
        path = []
        while region not in cache:
            path.append(region)
            region = region.outer_region
        cache.update(dict.fromkeys(path, cache[region]))
        return cache[region]

    return is_inside


def _get_region_lines(regions: set[Element], lines: list[Line]) -> list[Line]:
    """Return the regions' lines and tables, nested lines between them, and leading headings."""

    def is_selected(region: Element) -> bool:
        is_cell = region.tag == "td" and region.outer_region.tag != "body"
        return region in regions or is_cell and region.outer_region in regions

    selected_indices = [
        i for i, line in enumerate(lines) if line.text and is_selected(line.region)
    ]
    first, last = selected_indices[0], selected_indices[-1]
    while first and (lines[first - 1].is_heading or not lines[first - 1].text):
        first -= 1
    is_inside = _build_containment_check(
        regions | {region.outer_region for region in regions}
    )
    return [
        line for line in lines[first : last + 1] if line.text and is_inside(line.region)
    ]


def _drop_link_lists(lines: list[Line]) -> list[Line]:
    """Drop link-heavy lines, except for paragraphs and headings between prose lines."""
    prose_indices = [i for i, line in enumerate(lines) if _is_prose(line)]
    prose_span = (
        lines[prose_indices[0] : prose_indices[-1] + 1] if prose_indices else []
    )
    return [
        line
        for line in prose_span
        if _is_prose(line) or line.block == "p" or line.is_heading
    ]


def _is_prose(line: Line) -> bool:
    is_title = line.is_heading and line.region.tag in ARTICLE_TAGS
    return is_title or line.prose >= MIN_PROSE_RATIO * len(line.text)
