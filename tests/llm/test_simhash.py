"""Tests for SimHash clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tallframe.llm.components import connected_components
from tallframe.llm.queries import near_duplicate_groups
from tallframe.llm.simhash import HammingCode, SimHash, find_near_duplicate_pairs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_table_rows
from tests.support import assert_rows_equal, make_dataframe


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(number):
    return number - (number >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id, _ in rows]


def test_flip_masks_yield_all_codewords_within_hamming_distance():
    def syndrome(word):
        return np.bitwise_xor.reduce(
            [0, *(bit + 1 for bit in range(7) if word >> bit & 1)]
        )

    codewords = [word for word in range(128) if syndrome(word) == 0]
    flip_masks = HammingCode(3).ways(3)
    for word in range(128):
        neighbours = [word ^ mask for mask in flip_masks[syndrome(word)]]
        assert (neighbours[0] ^ word).bit_count() <= 1
        assert sorted(neighbours) == [
            codeword for codeword in codewords if (codeword ^ word).bit_count() <= 3
        ]


@pytest.mark.parametrize(
    ("checks", "distance"), [(5, 2), (6, 2), (5, 3), (3, 1), (5, 0)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, checks, distance):
    rng = Random(checks)
    values = [0, 2**64 - 1, 2**63, 2**31 + 1, 2**62 + 2**31]
    while len(values) < 500:
        values.append(
            rng.choice(values) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
        values.append(
            rng.choice([values[-1] ^ 1 << rng.randrange(64), rng.getrandbits(64)])
        )
    expected = [
        pair
        for pair in combinations(set(values), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = make_dataframe(
        spark, [(signed(value),) for value in set(values)], "fingerprint long"
    )
    actual = find_near_duplicate_pairs(
        fingerprints_df, distance, HammingCode(checks)
    ).collect()
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in expected
    )


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = Random(0)
    chain = Random(1).sample(range(-100, 0), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(300, 400)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_dataframe(spark, edges, "a long, b long"))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_mark_handles_edge_cases_and_near_duplicates(
    spark, either_plan, small_portions
):
    words = random_text(1, 600).split()
    edited = [
        " ".join([*words[:n], "Changed", *words[n + 1 :]]) for n in range(0, 600, 15)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *edited, "A  b", "a\vB", random_text(2, 20_000)]),
        (3, "a"),
    ]
    expected = brute_force_clusters(rows)
    assert len({root for *_, root in expected}) < len(
        {value for _, value, _ in expected}
    )
    marked_df = SimHash().mark(documents(spark, rows))
    assert_rows_equal(
        marked_df, [(doc_id, signed(value), root) for doc_id, value, root in expected]
    )


def test_drop_keeps_one_complete_row_per_cluster(spark):
    rows = [(5, "x y z"), (5, "x y z"), (5, "X y z"), (None, "x y  z"), (6, "x y z")]
    docs = documents(spark, [*rows, (6, "other"), (None, "alone"), (8, None), (9, "")])
    deduplicated_df = SimHash().drop(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, "x y z"), (6, "other"), (None, "alone"), (8, None)]
    assert_rows_equal(deduplicated_df.selectExpr("doc_id", "lower(text)"), expected)


def test_empty_input_returns_no_rows(spark):
    assert SimHash().mark(documents(spark, [])).collect() == []


def test_query_matches_brute_force_clusters(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", root)
        for doc_id, value, root in brute_force_clusters(rows)
    ]
    assert_rows_equal(near_duplicate_groups(spark, data_dir), expected)


def test_high_degree_nodes_exceeding_task_limit_form_one_component(spark, tight):
    edges = [
        (1, 2),
        *((2, n) for n in range(10, 700)),
        *((5000, n) for n in range(699, 1400)),
    ]
    components_df = connected_components(
        make_dataframe(spark, edges, "one long, other long")
    )
    assert_rows_equal(
        components_df, [(node, 1) for node in (2, *range(10, 1400), 5000)]
    )
