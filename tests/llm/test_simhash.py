import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from acquaint.llm.components import connected_components
from acquaint.llm.pigeonring import (
    find_near_duplicate_edges,
    build_segment_masks,
    filter_viable_pairs,
)
from acquaint.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from acquaint.sources.workspace import stage_as_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import to_multiset, collect_multiset


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(values, max_distance):
    return [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_simhash_bit_is_zero_on_tie():
    first = xxh64_intdigest(b"a b c", 42)
    second = xxh64_intdigest(b"b c d", 42)
    assert compute_simhash(b" A\tb  c\nd") == to_signed_int64(first & second)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_chain_filter_keeps_close_pairs_and_prunes_distant_pairs(max_distance):
    num_segments = max_distance + 1
    masks = np.array(build_segment_masks(0, num_segments) * 2)

    def count_viable_pairs(diffs) -> int:
        diffs, viable = np.array([to_signed_int64(value) for value in diffs]), set()
        for start in range(num_segments):
            candidates = diffs[diffs & masks[start] == 0]
            chains = np.tile(
                masks[start + 1 : start + num_segments - 1], (len(candidates), 1)
            )
            viable.update(
                candidates[filter_viable_pairs(candidates, chains, max_distance)]
            )
        return len(viable)

    close_diffs = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), max_distance)
    ]
    assert count_viable_pairs(close_diffs) == len(close_diffs)
    distant_diffs = [
        random.Random(seed).getrandbits(64) & ~int(masks[0]) for seed in range(100)
    ]
    assert count_viable_pairs(distant_diffs) == (0 if max_distance > 1 else 100)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 8), (1, 1024), (2, 60), (3, 1024)]
)
def test_edges_yield_same_components_as_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(5)] + [0, 2**64 - 1]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = {
        to_signed_int64(value)
        for value in values + [rng.getrandbits(12) for _ in range(100)]
    }
    df = stage_as_parquet(
        spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    )
    edges = find_near_duplicate_edges(df, max_distance, max_bucket).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, find_near_duplicate_pairs(values, max_distance)
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, node) for node in range(1000, 3000)],
        (9000, 9000),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=300
    )
    expected = [(node, -100) for node in range(-99, 100)]
    assert collect_multiset(roots_df) == to_multiset(
        *expected, *[(node, 1000) for node in [*range(1001, 3000), 5000]]
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows, text = make_edge_case_rows(), generate_prose("original", 800)
    for i in range(60):
        text = f"{text} {generate_prose(i, 1 + i % 5)}"
        rows += [
            (1000 - i, text),
            (2000 + i, text.replace("a", "A").replace(" ", "\t")),
        ]
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    values = {value for _, value in fingerprints}
    roots = reference_connected_components(values, find_near_duplicate_pairs(values, 2))
    assert 12 < len(set(roots.values())) < len(values) - 10

    def get_min_doc_id(value):
        return min(
            (n for n, v in fingerprints if roots[v] == roots[value] and n is not None),
            default=None,
        )

    expected = [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    ]
    assert collect_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == to_multiset(*expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    later_version = max(row for row in make_edge_case_rows() if row[0] == 8)
    expected = {row for row in make_edge_case_rows() if row[0] not in (2, 3)} - {
        later_version
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(deduplicated_df) == to_multiset(
        *[(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_table_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
