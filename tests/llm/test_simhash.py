import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quayside.llm.jobs import near_duplicates
from quayside.llm.simhash import link_fingerprints, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    documents,
    generate_text,
    read_sample_rows,
    split,
    table,
)


def reference_simhash(text):
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def close_groups(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_rows(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = close_groups(set(fingerprints), 4)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, candidate in zip(rows, fingerprints)
            if candidate in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


def test_job_matches_all_pairs_comparison(spark, odd_corpus):
    expected = expected_rows(
        read_sample_rows(odd_corpus, "documents", "doc_id", "text")
    )
    actual = row_counts(
        near_duplicates(spark, odd_corpus),
        "doc_id",
        "fingerprint",
        "component_id",
        "group_size",
    )
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected
    )


def test_handles_edge_case_rows_and_skewed_group(spark, no_broadcasts):
    similar_rows = [
        (100 + n, f"{generate_text('long', 3000)} {generate_text(n, 3)}")
        for n in range(10)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *similar_rows,
        (None, similar_rows[0][1].upper()),
        *((n, "copied many times") for n in range(30)),
    ]
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id, r.group_size) for r in actual
    ) == Counter(expected_rows(rows))
    assert [row.doc_id for row in actual if row.component_id == 100 and row.kept] == [
        100
    ]


@pytest.mark.parametrize(
    "distance, block_size", [(4, 512), (4, 16), (0, 512), (1, 512), (7, 64)]
)
def test_linked_components_match_brute_force_hamming_groups(
    spark, distance, block_size
):
    rng = random.Random(distance)

    def flip_bits(bits, count, positions=range(64)):
        return (bits ^ sum(1 << bit for bit in rng.sample(positions, count))) % 2**64

    centres = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        *centres,
        *(flip_bits(bits, distance + i % 2) for i, bits in enumerate(centres)),
    }
    fingerprints |= {
        flip_bits(centres[0], rng.randint(1, 6), range(0, 64, 3)) for _ in range(200)
    }
    fingerprints = {bits - 2**63 for bits in fingerprints}
    fingerprints_df = table(
        spark, "fingerprint bigint", ((bits,) for bits in fingerprints)
    )
    edges = link_fingerprints(fingerprints_df, distance, block_size).collect()
    assert connected_components(fingerprints, edges) == close_groups(
        fingerprints, distance
    )
    assert len(edges) < 4 * len(fingerprints)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
