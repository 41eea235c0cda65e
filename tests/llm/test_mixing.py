import math
import random
from collections import Counter, defaultdict

import pytest

from acquaint.llm import mixing
from acquaint.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from acquaint.sources.workspace import stage_as_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    split_words,
)
from tests.support import to_multiset, collect_multiset


def reference_targets(
    sizes: dict, weights: dict, share: float = 1, epochs: float = 3
) -> dict:
    """Allocate the budget by weight, cap each source at ``epochs``, and redistribute the excess."""
    targets, uncapped_sources = dict.fromkeys(sizes, 0), {
        s for s in sizes if weights.get(s)
    }
    budget = share * sum(sizes.values())
    while uncapped_sources:
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped = {
            s: epochs * sizes[s]
            for s in uncapped_sources
            if targets[s] > epochs * sizes[s]
        }
        if not capped:
            break
        targets |= capped
        budget -= sum(capped.values())
        uncapped_sources -= capped.keys()
    return targets


def assert_valid_mix(plan, rows, weights, **options):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    assert rows_by_source.keys() == sizes.keys()
    for source, target in reference_targets(sizes, weights, **options).items():
        source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    shares = {"hot": 60, "b": 20, "c": 15, "tiny": 1, "small": 3, None: 9}
    sources = rng.choices(list(shares), shares.values(), k=3000)
    return [
        (n, "w " * int(rng.paretovariate(1.5)), source)
        for n, source in enumerate(sources)
    ]


def test_sources_reach_targets_regardless_of_partitioning(spark, many_partitions, rows):
    docs = stage_as_parquet(make_documents_df(spark, rows))
    weights = dict(zip(["b", "c", "hot", "small", "tiny", None], [1, 2, 3] * 2))
    weights_df = stage_as_parquet(assign_cyclic_weights(docs, [1, 2, 3]))
    assert dict(weights_df.collect()) == weights
    plan = plan_mix(docs, weights_df)
    assert_valid_mix(plan, rows, weights)
    assert collect_multiset(
        plan_mix(docs.repartition(7), weights_df)
    ) == collect_multiset(plan)
    assert collect_multiset(plan_mix(docs, weights_df, seed=1)) != collect_multiset(
        plan
    )


@pytest.mark.parametrize("share", [0.25, 5])
def test_unweighted_sources_are_excluded_with_broadcast_disabled(
    spark, rows, monkeypatch, share
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    weights = {"hot": 0.1, "b": 0.0, "c": None, "tiny": 7.0, "absent": 9.0}
    weights_df = spark.createDataFrame(weights.items(), "source string, weight double")
    plan = plan_mix(
        make_documents_df(spark, rows), weights_df, share=share, max_epochs=1.5
    )
    assert_valid_mix(plan, rows, weights, share=share, epochs=1.5)


def test_apply_mix_follows_plan_and_preserves_columns_for_edge_cases(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, [1, 2, 3])
    sorted_sources = ["", "Z", "a", "b", "é", "\uffff", "😀", None]
    plan = stage_as_parquet(plan_mix(odd_docs, weights_df))
    assert_valid_mix(
        plan, make_edge_case_rows(), dict(zip(sorted_sources, [1, 2, 3] * 3))
    )
    copies = {(row.doc_id, row.source): row.copies for row in plan.collect()}
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in make_edge_case_rows()
        for _ in range(copies[row[0], row[2]])
    ]
    assert collect_multiset(apply_mix(odd_docs, plan)) == to_multiset(*expected)


def test_empty_table_returns_empty_mix(no_docs):
    assert (
        apply_mix(
            no_docs, plan_mix(no_docs, assign_cyclic_weights(no_docs, [1]))
        ).collect()
        == []
    )
