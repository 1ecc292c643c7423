"""Extract the main text of web pages using minimum-cut labelling.

A classifier scores each block with its log odds of being content. These become the edge capacities to the source
(content) and the sink (boilerplate). Adjacent and sibling blocks are connected by edges whose capacity decreases with
tree distance. The minimum cut gives the optimal labelling of the whole page, in which an ambiguous block, such as a
short heading or a line of links, takes the label of its neighbours. Extraction requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.llm.batches import apply_in_chunks, map_batches, sanitize_text
from nearshelf.llm.html_blocks import HEADINGS, Block, blocks_of
from nearshelf.llm.html_zones import Zone
from nearshelf.llm.min_cut import min_cut_labels

# Block features and their default weights before training.
PRIOR_WEIGHTS = {
    "bias": -2.5,
    "length": 2.0,
    "linked": -7.0,
    "sentence": 0.7,
    "paragraph": 0.5,
    "title": 2.0,
    "company": 2.5,
}

# Log odds adjustment per zone. The UNMARKED penalty applies only if the page marks other text as content.
_ZONE_ODDS = {
    Zone.UNMARKED: -6.0,
    Zone.MAIN: 2.0,
    Zone.ARTICLE: 5.0,
    Zone.FRAME: -8.0,
    Zone.FURNITURE: -12.0,
}
_CONTENT_ZONES = (Zone.MAIN, Zone.ARTICLE)

# Cap on the classifier's log odds, so that unambiguous markup takes precedence.
_MAX_TEXT_ODDS = 5.0

# Cost of assigning different labels to adjacent siblings and to non-adjacent siblings, respectively.
_ADJACENT, _SIBLINGS = 2.0, 0.5

# Scale factor for converting log odds to integer capacities.
_RESOLUTION = 1000

# Per-example strength of the L2 regularization towards the prior, and number of Newton iterations.
_PRIOR_PULL, _NEWTON_STEPS = 0.2, 10

_SENTENCE_ENDS = tuple('.!?…。！？"”»)')


def fit_classifier(
    pages: DataFrame, sample_pages: int = 1000, max_blocks: int = 50_000
) -> np.ndarray:
    """Fit logistic regression weights for the features in ``PRIOR_WEIGHTS`` using weak supervision.

    Blocks that the markup identifies as article or boilerplate provide the training labels, so the model can then
    classify unmarked blocks. Samples about ``sample_pages`` distinct pages by hash and uses at most ``max_blocks`` of
    their blocks. Returns the prior weights if there are no labelled blocks.
    """

    def extract_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in map(blocks_of, batch[0].to_pylist()):
                if labelled_indices := [
                    i for i, block in enumerate(blocks) if block.zone >= Zone.ARTICLE
                ]:
                    labels = [blocks[i].zone == Zone.ARTICLE for i in labelled_indices]
                    yield pa.record_batch(
                        {
                            "features": _features(blocks)[labelled_indices].tolist(),
                            "content": labels,
                        }
                    )

    stride = max(pages.count() // sample_pages, 1)
    sample = (
        pages.filter(F.pmod(F.xxhash64("html"), stride) == 0)
        .select(sanitize_text("html").alias("html"))
        .distinct()
    )
    examples = map_batches(
        sample, extract_examples, "features array<double>, content boolean"
    )
    table = (
        examples.orderBy(F.xxhash64("features"), "content").limit(max_blocks).toArrow()
    )
    features = np.array(table["features"].to_pylist()).reshape(-1, len(PRIOR_WEIGHTS))
    return _fit_logistic_regression(features, table["content"].to_numpy().astype(float))


def extract_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add or replace the ``text`` column with the content blocks of ``html``, one per line in document order.

    Pages that are null, empty or have no content produce an empty string. Malformed markup is parsed on a best-effort
    basis. Blocks equally likely to be content or boilerplate are dropped. Each row is processed independently.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, weights) for html in htmls.to_pylist()]
        )

    return pages.withColumn(
        "text", apply_in_chunks(pages, sanitize_text("html"), extract, "string")
    )


def extract_main_text(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Return the content blocks of a single page, one per line."""
    blocks = _demote_secondary_content(blocks_of(html))
    scores = np.rint(_RESOLUTION * _log_odds(blocks, weights)).astype(int).tolist()
    labels = min_cut_labels(scores, _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _demote_secondary_content(blocks: list[Block]) -> list[Block]:
    """If articles with an h1 contain most of the marked content, reset the rest (e.g. teasers) to ``UNMARKED``."""
    main_articles = {
        block.article
        for block in blocks
        if block.zone == Zone.ARTICLE and block.tag == "h1"
    }
    lengths: Counter[bool] = Counter()
    for block in blocks:
        lengths[block.article in main_articles] += block.plain_length * (
            block.zone in _CONTENT_ZONES
        )
    if lengths[True] <= lengths[False]:
        return blocks
    return [
        (
            b._replace(zone=Zone.UNMARKED)
            if b.zone in _CONTENT_ZONES and b.article not in main_articles
            else b
        )
        for b in blocks
    ]


def _features(blocks: list[Block]) -> np.ndarray:
    """Build the feature matrix, with one row per block.

    The "company" feature is the non-link text length of the block's container relative to the page's largest
    container. Text also counts at half weight towards the parent container. If that makes the parent the largest,
    it is assumed to be an article whose paragraphs are individually wrapped.
    """
    lengths: Counter[int] = Counter()
    for block in blocks:
        for container, weight in zip(block.containers, (1, 0.5)):
            lengths[container] += weight * block.plain_length
    max_length = max([1, *lengths.values()])
    rows = [
        (
            1,
            min(math.log(len(block.text), 400), 1),
            block.linked**2,
            block.text.endswith(_SENTENCE_ENDS),
            block.tag == "p" or block.tag in HEADINGS,
            block.tag == "h1",
            max(
                lengths[block.containers[0]] / max_length,
                lengths[block.containers[1]] == max_length,
            )
            * 2
            - 1,
        )
        for block in blocks
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _log_odds(blocks: list[Block], weights: Sequence[float]) -> np.ndarray:
    has_marked_content = any(block.zone in _CONTENT_ZONES for block in blocks)
    zone_odds = _ZONE_ODDS if has_marked_content else _ZONE_ODDS | {Zone.UNMARKED: 0.0}
    return (_features(blocks) @ weights).clip(max=_MAX_TEXT_ODDS) + [
        zone_odds[b.zone] for b in blocks
    ]


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent or sibling blocks, but not across zones, which the markup already separates."""
    last_index: dict[tuple, int] = {}
    for i, block in enumerate(blocks):
        if i and blocks[i - 1].zone == block.zone:
            yield i - 1, i, round(_RESOLUTION * _ADJACENT / max(block.distance - 1, 1))
        sibling = last_index.get((block.containers, block.zone), i)
        if sibling < i - 1:
            yield sibling, i, round(_RESOLUTION * _SIBLINGS)
        last_index[block.containers, block.zone] = i


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    l2_strength = _PRIOR_PULL * (len(labels) + 1)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + l2_strength * np.eye(
            len(prior)
        )
        weights = weights - np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_strength * (weights - prior)
        )
    return weights
