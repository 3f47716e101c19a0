"""SimHash near-duplicate detection using an inverted index of positional bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. Every distinct
fingerprint is indexed by (position, byte). Within a posting list, matching bytes are counted for
each pair, and the Hamming distance is verified only for pairs that reach the minimum.

An oversized posting list is recursively intersected with the lists of later positions until it is
small enough. This preserves every pair and bounds the work per posting regardless of the size of
the corpus or of a near-duplicate group. Tasks return spanning forests rather than pairs.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
)

from tallywatch.llm.expressions import sanitized_text
from tallywatch.llm.rows import document_key, select_documents_by_key, salted_left_join
from tallywatch.llm.shards import map_shards
from tallywatch.operators.components import (
    find_component_roots,
    compute_component_labels,
)
from tallywatch.operators.joins import union_all
from tallywatch.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# At this size, pairwise comparison costs about as much per posting as a shuffle to split the list.
MAX_POSTING_LIST_SIZE = 2048

_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
_MAX_BROADCAST_LISTS = 500_000


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is
    identified by its smallest id (null if all its ids are null). Null or blank texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows. ``max_list_size`` affects only how work is partitioned.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _find_components(fingerprints, max_distance, max_list_size)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labels = salted_left_join(
        members.drop("key"), component_ids, "root", col("fingerprint")
    )
    doc_fingerprints = fingerprints.select("key.doc_id", "fingerprint")
    return salted_left_join(
        doc_fingerprints, labels.drop("root"), "fingerprint", col("doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Keep one unchanged row per ``find_simhash_groups`` component: the one with the smallest id."""
    members = _find_components(
        _compute_fingerprints(docs, shingle_words), max_distance, max_list_size
    )
    return select_documents_by_key(
        docs, members.groupBy("root").agg(F.min("key").alias("key"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as the full near-duplicate graph.

    Args:
        fingerprints: distinct values in the ``fingerprint`` column.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("only distances from 0 to 7 guarantee a shared byte")
    postings = union_all(
        list(_build_posting_lists(fingerprints, max_distance, max_list_size))
    )
    return (
        postings.select("list.*", "fingerprint")
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits", "fingerprint")
        .mapInArrow(
            lambda batches: _link_posting_lists(batches, max_distance),
            "src long, dst long",
        )
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")

    def fingerprint_shard(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    keyed_docs = docs.select(
        document_key().alias("key"), sanitized_text().cast("binary").alias("text")
    )
    return materialize(
        map_shards(
            keyed_docs, col("text"), fingerprint_shard, "fingerprint long", ["key"]
        )
    )


def _find_components(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and its component ``root``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = find_component_roots(
        find_spanning_edges(distinct, max_distance, max_list_size)
    )
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(members.withColumn("root", coalesce("root", "fingerprint")))


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> Iterator[DataFrame]:
    """Yield postings (``list``, ``fingerprint``) such that every near-duplicate pair shares a list.

    A list holds the fingerprints that have the same ``bits`` under its ``mask``. Only the masks of
    oversized lists are collected to the driver; masks encode positions, so their number is bounded.
    """
    to_split = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    while masks:
        refined = to_split.select(
            "fingerprint", explode(_refined_masks_column(masks, max_distance))
        )
        bits = col("fingerprint").bitwiseAND(col("col"))
        postings = refined.select(
            struct(col("col").alias("mask"), bits.alias("bits")).alias("list"),
            "fingerprint",
        )
        is_splittable = bit_count("list.mask") < 64 - max_distance
        oversized_lists = materialize(
            postings.groupBy("list")
            .count()
            .filter((col("count") > max_list_size) & is_splittable)
        )
        list_counts_by_mask = dict(
            oversized_lists.groupBy("list.mask").count().collect()
        )
        masks = sorted(list_counts_by_mask)
        if not masks:
            yield postings
            return
        if sum(list_counts_by_mask.values()) <= _MAX_BROADCAST_LISTS:
            flagged = postings.join(broadcast(oversized_lists), "list", "left")
        else:
            flagged = salted_left_join(
                postings, oversized_lists, "list", col("fingerprint")
            )
        flagged = materialize(flagged)
        yield flagged.filter("count IS NULL").drop("count")
        to_split = flagged.filter("count IS NOT NULL").select(
            "fingerprint", "list.mask"
        )


def _refined_masks_column(masks: list[int], max_distance: int) -> Column:
    """Map the row's ``mask`` to the refined masks used to split its posting list."""
    entries = []
    for mask in masks:
        refined_masks = np.array(refine_mask(mask % (1 << 64), max_distance), np.uint64)
        entries += [lit(mask).cast("long"), lit(refined_masks.view(np.int64))]
    return create_map(*entries)[col("mask")]


def refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of ``mask`` such that every pair its list covers matches on at least one.

    A list covers the near-duplicate pairs whose first matching bytes are those of its mask. Their
    next matching byte occurs after at most ``max_distance`` skipped positions in total. Once the
    guaranteed number of bytes is reached, the remaining bits are split round-robin into
    ``max_distance + 1`` parts, at least one of which must match (pigeonhole principle).
    """
    shared_bytes = mask.bit_count() // 8
    if shared_bytes < 8 - max_distance:
        positions = range(mask.bit_length() // 8, shared_bytes + max_distance + 1)
        return [mask | 0xFF << 8 * position for position in positions]
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [
        mask | sum(unmasked_bits[part :: max_distance + 1])
        for part in range(max_distance + 1)
    ]


def _link_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted postings, buffering each batch's last list until it is complete."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        postings = np.hstack(
            [buffered, [values.to_numpy() for values in batch.columns]]
        )
        last_start = _posting_list_bounds(postings)[-2]
        buffered = postings[:, last_start:]
        yield _build_spanning_forest(postings[:, :last_start], max_distance)
    yield _build_spanning_forest(buffered, max_distance)


def _posting_list_bounds(postings: np.ndarray) -> np.ndarray:
    key_changed = (postings[:2, 1:] != postings[:2, :-1]).any(axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [postings.shape[1]]])


def _build_spanning_forest(postings: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Find near-duplicate pairs in each list and link each node to its component's smallest node."""
    fingerprints = postings[2]
    bounds = _posting_list_bounds(postings)
    successor_counts = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(fingerprints)) - 1
    )
    sort_order = np.argsort(successor_counts, kind="stable")
    reordered = fingerprints[sort_order]
    successor_counts = successor_counts[sort_order]
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, successor_counts.max(initial=0) + 1):
        start = np.searchsorted(successor_counts, offset)
        left = reordered[start:]
        right = fingerprints[sort_order[start:] + offset]
        shared_bytes = np.bitwise_count(
            (left.view(np.uint8) == right.view(np.uint8)).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        left, right = left[candidates], right[candidates]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        pairs.append(np.stack([left[is_close], right[is_close]]))
    nodes, endpoints = np.unique(np.hstack(pairs).ravel(), return_inverse=True)
    roots = nodes[compute_component_labels(*np.split(endpoints, 2), len(nodes))]
    return pa.record_batch({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})
