"""Test SimHash grouping against reference fingerprints and an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tallywatch.llm.simhash import (
    drop_near_duplicates,
    refine_mask,
    find_simhash_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    words_of,
)
from tests.support import make_dataframe


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))
    )


def find_pairs_within_distance(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(fingerprints, edges) -> dict[int, frozenset]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def test_near_duplicates_and_edge_cases_match_brute_force(spark):
    original_words = make_text(1, 1_500).split()
    variants = [
        " ".join([*original_words[:i], "EDITED", *original_words[i:]])
        for i in range(0, 1_500, 50)
    ]
    rows = make_edge_case_documents() + [
        (100 + i, text, "c") for i, text in enumerate(variants)
    ]
    rows.append((99, make_text(8).upper(), "c"))
    fingerprints = [compute_reference_fingerprint(text) for _, text, _ in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 3)
    )

    def get_component_id(fingerprint: int) -> int | None:
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        return min(set(ids) - {None}, default=None)

    docs_df = make_documents_df(spark, rows)
    expected = Counter(
        (row[0], fingerprint, get_component_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    )
    assert max(map(len, components.values())) > 3
    assert (
        collect_row_counts(
            find_simhash_groups(docs_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (get_component_id(min(component)),) for component in set(components.values())
    )


@pytest.mark.parametrize(
    "distance, longest_list", [(3, 2048), (3, 24), (1, 8), (5, 100)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, configure, distance, longest_list
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, fingerprints = random.Random(distance), set()
    for variable_bits in (range(64), range(40, 64), range(0, 64, 3)):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(150):
            flipped_bits = rng.sample(variable_bits, rng.randint(1, distance + 3))
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
                )
            )
    fingerprints_df = make_dataframe(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = find_spanning_edges(fingerprints_df, distance, longest_list).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_fingerprints_at_hamming_distance_three_share_a_mask_at_every_depth():
    for bits in combinations(range(0, 64, 3), 3):
        diff_bits, mask = sum(1 << bit for bit in bits), 0
        while mask.bit_count() < 61:
            mask = next(
                refined_mask
                for refined_mask in refine_mask(mask, 3)
                if not refined_mask & diff_bits
            )


def test_empty_input(spark):
    assert find_simhash_groups(make_documents_df(spark, [])).count() == 0
