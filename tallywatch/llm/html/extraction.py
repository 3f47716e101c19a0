"""Train the content model on labelled pages and use it to extract main text.

A node is labelled as content if any descendant text block is. Parent-child potentials propagate
evidence both ways: a plain paragraph inherits the label of its enclosing comment section or
article, and its own features influence those ancestors. Pages are independent, so extraction needs
no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_prepend, col, size, xxhash64

from tallywatch.llm.expressions import sanitized_text
from tallywatch.llm.html.dom import Node, parse_page
from tallywatch.llm.html.features import extract_node_features
from tallywatch.llm.html.tree_model import Forest, fit_weights, sum_product
from tallywatch.llm.rows import seeded_sample
from tallywatch.llm.shards import map_shards
from tallywatch.sources.scratch import materialize

_TREE_SCHEMA = "parents array<int>, kinds array<int>, labels array<int>, features array<array<string>>"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and sampling limits for training a content model.

    Attributes:
        max_pages, max_page_nodes: Limits on the training sample, which is collected to the driver.
            Larger pages are excluded from training; extraction has no such limit.
        min_feature_pages: Minimum number of pages a feature must occur on.
        penalty: Ridge (L2) regularisation strength.
    """

    max_pages: int = 1_200
    max_page_nodes: int = 1_000
    min_feature_pages: int = 3
    penalty: float = 0.1
    iterations: int = 150
    seed: int = 42


@dataclass(frozen=True)
class ContentModel:
    """Feature weights and parent-child potentials for classifying nodes as content."""

    weights: dict[str, float]
    potentials: np.ndarray

    def marginals(self, pages: Sequence[Sequence[Node]]) -> list[np.ndarray]:
        """Return each node's marginal probability of being content, as one array per page."""
        get_weight = self.weights.get
        defaults = repeat(0.0)
        scores = [
            sum(map(get_weight, features, defaults))
            for page in pages
            for features in extract_node_features(page)
        ]
        forest = _build_forest([_get_tree_shape(page) for page in pages])
        content_probs = sum_product(forest, np.array(scores), self.potentials).content
        return np.split(content_probs, np.cumsum([len(page) for page in pages])[:-1])


def train_content_model(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ContentModel:
    """Fit a model on a bounded sample of labelled pages, ignoring rows with null HTML or labels.

    Args:
        labelled_df: Pages with ``html`` and ``main_blocks``, the content texts in document order.

    Raises:
        ValueError: If there are no usable training pages.
    """

    def featurize_page(html: str, *main_blocks: str) -> tuple[list, list, list, list]:
        nodes = parse_page(html)
        return (
            *_get_tree_shape(nodes),
            label_nodes(nodes, main_blocks),
            extract_node_features(nodes),
        )

    def featurize_shard(pages: pa.Array) -> list[tuple]:
        return list(zip(*(featurize_page(*page) for page in pages.to_pylist())))

    page_col = array_prepend(
        array_compact("main_blocks"), sanitized_text("html")
    ).alias("page")
    valid_df = materialize(
        labelled_df.dropna(subset=["html", "main_blocks"]).select(page_col)
    )
    sample_df = seeded_sample(valid_df, col("page"), settings.max_pages, settings.seed)
    sample_df = sample_df.withColumn("order", xxhash64("page"))
    trees = map_shards(sample_df, col("page"), featurize_shard, _TREE_SCHEMA, ["order"])
    trees = (
        trees.filter(size("parents") <= settings.max_page_nodes)
        .toArrow()
        .sort_by("order")
    )
    if not len(trees):
        raise ValueError("there is no labelled page to learn from")
    return _fit_content_model(trees, settings)


def extract_main_text(
    pages_df: DataFrame,
    model: ContentModel,
    threshold: float = 0.5,
    keep_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract each page's content, returning ``keep_cols``, ``blocks`` and their ``marginals``.

    The full ``html`` is parsed, and blocks with a content probability above ``threshold`` are
    returned in document order. Null, empty and textless pages produce no blocks, and malformed
    markup is parsed on a best-effort basis. Duplicate rows are preserved, and empty input returns
    an empty DataFrame.
    """

    def extract_shard(shard: pa.Array) -> tuple[list, list]:
        trees = [parse_page(html) for html in shard.to_pylist()]
        blocks, marginals = [], []
        for nodes, probs in zip(trees, model.marginals(trees)):
            content_indices = [
                i for i in np.flatnonzero(probs > threshold).tolist() if nodes[i].text
            ]
            blocks.append([nodes[i].text for i in content_indices])
            marginals.append(probs[content_indices])
        return blocks, marginals

    output_schema = "blocks array<string>, marginals array<double>"
    return map_shards(
        pages_df, sanitized_text("html"), extract_shard, output_schema, keep_cols
    )


def label_nodes(nodes: Sequence[Node], main_blocks: Sequence[str]) -> list[int]:
    """Label text nodes aligned with ``main_blocks`` and their ancestors as 1, all others as 0."""
    leaf_indices = [idx for idx, node in enumerate(nodes) if node.text]
    target_blocks = [" ".join(block.split()) for block in main_blocks]
    alignment = SequenceMatcher(
        None, [nodes[idx].text for idx in leaf_indices], target_blocks
    )
    labels = [0] * len(nodes)
    for start, _, length in alignment.get_matching_blocks():
        for idx in leaf_indices[start : start + length]:
            while idx >= 0 and not labels[idx]:
                labels[idx], idx = 1, nodes[idx].parent
    return labels


def _get_tree_shape(nodes: Sequence[Node]) -> tuple[list[int], list[int]]:
    return [node.parent for node in nodes], [1 if node.text else 0 for node in nodes]


def _build_forest(shapes: Sequence[tuple[list[int], list[int]]]) -> Forest:
    all_parents, all_kinds = [], []
    for parents, kinds in shapes:
        offset = len(all_parents)
        all_parents += [-1, *(parent + offset for parent in parents[1:])]
        all_kinds += kinds
    return Forest(all_parents, all_kinds)


def _fit_content_model(trees: pa.Table, settings: TrainingSettings) -> ContentModel:
    features_by_page = trees["features"].combine_chunks()
    features_by_node = features_by_page.flatten()
    dict_encoded = features_by_node.flatten().dictionary_encode()
    node_indices = features_by_node.value_parent_indices().to_numpy()
    codes = dict_encoded.indices.to_numpy()
    page_indices = features_by_page.value_parent_indices().to_numpy()[node_indices]
    doc_frequency = np.bincount(
        np.unique(codes.astype(np.int64) << 32 | page_indices) >> 32
    )
    is_frequent = doc_frequency[codes] >= min(settings.min_feature_pages, len(trees))
    frequent_codes, feature_indices = np.unique(codes[is_frequent], return_inverse=True)
    weights, potentials = fit_weights(
        _build_forest(
            list(zip(trees["parents"].to_pylist(), trees["kinds"].to_pylist()))
        ),
        trees["labels"].combine_chunks().flatten().to_numpy(),
        node_indices[is_frequent],
        feature_indices,
        settings.penalty,
        settings.iterations,
    )
    feature_names = dict_encoded.dictionary.take(frequent_codes).to_pylist()
    return ContentModel(dict(zip(feature_names, weights.tolist())), potentials)
