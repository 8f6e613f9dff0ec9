"""Separate a page's main content from its boilerplate using a minimum cut.

A logistic classifier gives each block its log-odds of being content, which become the source and
sink capacities. Smoothness edges connect blocks that are adjacent or share a container, so a short
line inside an article is kept and a long one inside a menu is dropped. The cut is the labelling with
the minimum total cost (Greig, Porteous and Seheult, 1989). Extraction requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.batches import logistic, map_text_chunks, make_struct_array
from tableferry.llm.columns import sanitize_text, with_struct_fields
from tableferry.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    Block,
    Element,
    parse_page,
)
from tableferry.llm.min_cut import find_source_side
from tableferry.llm.sampling import bounded_sample

# Block features and their prior weights, used to initialize and regularize training.
PRIOR_WEIGHTS = {
    "constant": -4.5,
    "log_length": 0.5,
    "link_share": -4.0,
    "ends_sentence": 0.3,
    "is_paragraph_or_title": 0.5,
    "share_of_container": 4.5,
    "apart_from_title": -3.5,
}

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Elements that lay out text within a container without starting a new page region.
_FLOW_TAGS = _PROSE_TAGS | frozenset(
    "caption dd dl dt figcaption figure hgroup li ol table tbody tfoot th thead tr ul".split()
)
_SENTENCE_ENDS = tuple('.!?"”。')
_CAPACITY_PER_NAT = 100
_BLOCKS_PER_SAMPLED_PAGE = 64


@dataclass(frozen=True)
class BlockClassifier:
    """Feature weights and labelling costs, in nats.

    The feature log-odds are clipped to a magnitude of ``feature_limit``. Markup then subtracts
    ``furniture_cost`` for boilerplate or adds ``article_gain``. Labelling two neighbouring blocks
    differently costs ``smoothness`` within a container and a quarter of that across containers.
    """

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    feature_limit: float = 4.0
    furniture_cost: float = 10.0
    article_gain: float = 4.5
    smoothness: float = 2.0


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 1000, prior_strength: float = 0.2
) -> BlockClassifier:
    """Fit the weights on at most ``sample_pages`` pages, using labels derived from their markup.

    The fitted weights also apply to pages without semantic markup. The mean logistic loss is
    regularized towards ``PRIOR_WEIGHTS``, which are used unchanged if no block is labelled.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for html in batch["html"].to_pylist()
                for row in _Page(html).examples()
            ]
            yield pa.record_batch({"example": pa.array(rows, pa.list_(pa.float64()))})

    sample = bounded_sample(
        pages.select(sanitize_text("html").alias("html")), sample_pages
    )
    arrow_examples = sample.mapInArrow(
        extract_examples, "example array<double>"
    ).toArrow()["example"]
    if not len(arrow_examples):
        return BlockClassifier()
    examples = (
        arrow_examples.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(arrow_examples), -1)
    )
    labels, features = examples[:, 0], examples[:, 1:]
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    # Use an upper bound on the Hessian so that every step decreases the loss.
    hessian_bound = features.T @ features / (4 * len(labels)) + prior_strength * np.eye(
        len(prior)
    )
    for _ in range(50):
        gradient = features.T @ (logistic(features @ weights) - labels) / len(labels)
        weights = weights - np.linalg.solve(
            hessian_bound, gradient + prior_strength * (weights - prior)
        )
    return BlockClassifier(tuple(weights.round(6).tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add the main content of ``html`` as ``text``, with ``n_blocks`` and ``n_content_blocks``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A page that is null, empty or has no main content yields an
    empty string. A block is treated as boilerplate when both labels cost the same. Duplicate rows
    get the same text. Existing output columns are overwritten and other columns are preserved.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        texts, n_blocks, n_content_blocks = [], [], []
        for page in map(_Page, htmls.to_pylist()):
            content = page.content(classifier)
            texts.append("\n".join(content))
            n_blocks.append(len(page.blocks))
            n_content_blocks.append(len(content))
        return make_struct_array(
            text=texts, n_blocks=n_blocks, n_content_blocks=n_content_blocks
        )

    return_type = "struct<text: string, n_blocks: bigint, n_content_blocks: bigint>"
    return with_struct_fields(
        pages, map_text_chunks(extract, return_type, sanitize_text("html"))
    )


class _Page:
    """A parsed page's text blocks, each with its region label and container element."""

    def __init__(self, html: str):
        self.blocks, elements = parse_page(html)
        region_labels = _label_regions(elements)
        self.elements = elements
        containers = {elements[0]: elements[0]}
        for element in elements[1:]:
            inherits_container = element.tag in _FLOW_TAGS and not element.mark
            containers[element] = (
                containers[element.parent] if inherits_container else element
            )
        self.marks = [region_labels[block.element] for block in self.blocks]
        self.containers = [containers[block.element] for block in self.blocks]
        # Merge an unlabelled single-block container, such as a cell or wrapper div, into its parent.
        block_counts = Counter(self.containers)
        for i, container in enumerate(self.containers):
            if block_counts[container] == 1 and container.parent and not container.mark:
                self.containers[i] = containers[container.parent]

    def features(self) -> Iterator[tuple[float, ...]]:
        prose_chars: Counter[Element] = Counter()
        for block, label, container in zip(self.blocks, self.marks, self.containers):
            prose_chars[container] += (label != FURNITURE) * (
                len(block.text) - block.link_chars
            )
        max_prose_chars = max([1, *prose_chars.values()])
        title_region = self._around_title(least_prose=max_prose_chars / 5)
        for block, container in zip(self.blocks, self.containers):
            yield *_block_features(block), prose_chars[
                container
            ] / max_prose_chars, float(block.element not in title_region)

    def examples(self) -> list[tuple[float, ...]]:
        """Return ``(label, *features)`` for an evenly spaced sample of the labelled blocks."""
        labelled = [
            (float(label == ARTICLE), *features)
            for label, features in zip(self.marks, self.features())
            if label
        ]
        return labelled[:: len(labelled) // _BLOCKS_PER_SAMPLED_PAGE + 1]

    def content(self, classifier: BlockClassifier) -> list[str]:
        bias_by_label = {
            FURNITURE: -classifier.furniture_cost,
            ARTICLE: classifier.article_gain,
            UNMARKED: -classifier.article_gain / 2 if ARTICLE in self.marks else 0.0,
        }
        terminal_capacities = []
        for label, features in zip(self.marks, self.features()):
            log_odds = sum(
                weight * value for weight, value in zip(classifier.weights, features)
            )
            log_odds = max(
                -classifier.feature_limit, min(log_odds, classifier.feature_limit)
            )
            terminal_capacities.append(
                round(_CAPACITY_PER_NAT * (log_odds + bias_by_label[label]))
            )
        content_mask = find_source_side(
            terminal_capacities,
            self._edges(round(_CAPACITY_PER_NAT * classifier.smoothness)),
        )
        return [
            block.text
            for block, is_content in zip(self.blocks, content_mask)
            if is_content
        ]

    def _around_title(self, least_prose: float) -> set[Element]:
        """Return the elements of the smallest region with enough prose around each main title.

        Falls back to all elements if no region qualifies.
        """
        region_elements, visited = set(), {None}
        for block, label in zip(self.blocks, self.marks):
            region = (
                block.element
                if block.element.tag == "h1" and label != FURNITURE
                else None
            )
            while region not in visited:
                visited.add(region)
                if region.prose - block.element.prose >= least_prose:
                    region_elements.add(region)
                else:
                    region = region.parent
        for element in self.elements:
            if element.parent in region_elements:
                region_elements.add(element)
        return region_elements or set(self.elements)

    def _edges(self, capacity: int) -> Iterator[tuple[int, int, int]]:
        """Yield edges linking each block to its predecessors on the page and in its container."""
        last_index: dict[Element, int] = {}
        for i, container in enumerate(self.containers):
            if container in last_index:
                yield last_index[container], i, capacity
            if i and last_index.get(container) != i - 1:
                yield i - 1, i, capacity // 4
            last_index[container] = i


def _block_features(block: Block) -> tuple[float, ...]:
    return (
        1.0,
        math.log(len(block.text)),
        block.link_chars / len(block.text),
        float(block.text.endswith(_SENTENCE_ENDS)),
        float(block.element.tag in _PROSE_TAGS),
    )


def _label_regions(elements: list[Element]) -> dict[Element, int]:
    """Resolve each element's effective label. Boilerplate labels propagate to all descendants.

    A boilerplate label is ignored on a wrapper that contains nearly all prose along with the main
    title or region (such as a form around the page), and on a header with the article's title.
    """
    contains_main = {element for element in elements if element.tag in ("h1", "main")}
    for element in reversed(elements[1:]):
        if element in contains_main:
            contains_main.add(element.parent)
    region_labels = {elements[0]: UNMARKED}
    for element in elements[1:]:
        parent_label = region_labels[element.parent]
        label = element.mark
        if label == FURNITURE and element in contains_main:
            wraps_page = (
                element.tag in ("div", "form")
                and element.prose > 0.8 * elements[0].prose
            )
            if wraps_page or (
                parent_label == ARTICLE and element.parent.tag == "article"
            ):
                label = UNMARKED
        region_labels[element] = (
            FURNITURE if parent_label == FURNITURE else label or parent_label
        )
    return region_labels
