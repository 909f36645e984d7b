"""Test SimHash grouping against reference fingerprints and an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from shelfcast.llm.components import find_component_roots
from shelfcast.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_tuples

ALL_BITS = 2**64 - 1


def signed(bits):
    return bits - 2**64 if bits >> 63 else bits


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in majority_bits))


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def reference_edges(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_roots(nodes, edges):
    return {
        node: min(component)
        for node, component in reference_components(nodes, edges).items()
        if node != min(component)
    }


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    texts = ["One two", "ONE\tTWO\n", "one two three four"]
    for _ in range(6):
        words = generate_text(rng, 500).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [bits for _, bits in doc_fingerprints]
    groups = reference_components(fingerprints, reference_edges(fingerprints, 2))
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(bits):
        doc_ids = (
            doc_id
            for doc_id, other_bits in doc_fingerprints
            if other_bits in groups[bits] and doc_id is not None
        )
        return min(doc_ids, default=None)

    return [
        (doc_id, bits, get_min_doc_id(bits), min(groups[bits]))
        for doc_id, bits in doc_fingerprints
    ]


def test_groups_match_all_pairs_reference(spark, rows, expected):
    actual = collect_tuples(find_near_duplicate_groups(documents(spark, rows)))
    assert Counter(actual) == Counter(row[:3] for row in expected)


def test_keeps_exactly_one_row_per_group(spark, rows, expected):
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    representatives = {(min_doc_id, group) for _, _, min_doc_id, group in expected}
    assert Counter(row[0] for row in collect_tuples(deduplicated_df)) == Counter(
        min_doc_id for min_doc_id, _ in representatives
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_splitting_skewed_buckets_preserves_connected_components(spark, distance):
    rng = Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(300)}
    for centre in (0, rng.getrandbits(64)):
        bit_flips = (rng.sample(range(0, 64, 3), rng.randint(2, 5)) for _ in range(250))
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    actual = dict(
        collect_tuples(
            find_component_roots(
                build_similarity_edges(fingerprints_df, distance, table_rows=150)
            )
        )
    )
    assert actual == reference_roots(
        fingerprints, reference_edges(fingerprints, distance)
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(-40, 40), 80)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 600)), (7, 7)]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    assert sorted(collect_tuples(roots_df)) == sorted(
        reference_roots({*chain, *range(400, 600)}, edges).items()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
