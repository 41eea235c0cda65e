import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from acquaint.llm.min_cost_flow import Arc, find_min_cost_routes
from acquaint.llm.resharding import plan_transfers, reshard
from acquaint.llm.shards import Shards
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import collect_multiset


def shard_sizes(shards: Shards) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    slots = defaultdict(list)
    sizes = [0] * len(shards.files)
    for text, shard, slot in shards.read().select("text", "shard", "slot").collect():
        slots[shard].append(slot)
        sizes[shard] += len((text or "").encode()) + 16
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_finds_optimal_assignment(seed):
    rng, nodes = random.Random(seed), range(5)
    costs = {(a, b): rng.randrange(9) for a in nodes for b in nodes}
    arcs = [Arc(("from", a), ("to", b), 1, cost) for (a, b), cost in costs.items()]
    arcs += [Arc("s", ("from", n), 1) for n in nodes] + [
        Arc(("to", n), "t", 1) for n in nodes
    ]
    routes = find_min_cost_routes(arcs, "s", "t")
    min_cost = min(
        sum(costs[pair] for pair in enumerate(order)) for order in permutations(nodes)
    )
    assert len(routes) == 5
    assert sum(costs[a[1], b[1]] * amount for (a, b), amount in routes) == min_cost


@given(
    st.lists(st.integers(0, 10**14), max_size=12),
    st.lists(st.integers(0, 5), min_size=1, max_size=12).filter(any),
    st.dictionaries(st.integers(0, 11), st.sampled_from(["east", "west"])),
)
def test_plan_moves_only_the_surplus_of_each_shard_and_site(sizes, capacities, sites):
    transfers = plan_transfers(sizes, capacities, sites)
    sent, received = Counter(), Counter()
    for old_shard, new_shard, size in transfers:
        sent[old_shard] += size
        received[new_shard] += size
    assert sent == Counter(dict(enumerate(sizes)))
    for shard, capacity in enumerate(capacities):
        assert abs(received[shard] - sum(sizes) * capacity / sum(capacities)) <= 1
    assert sum(t.size for t in transfers if t.old != t.new) == (sent - received).total()
    surplus = Counter()
    for shard in range(12):
        surplus[sites.get(shard)] += sent[shard] - received[shard]
    cross_site_bytes = sum(
        t.size for t in transfers if sites.get(t.old) != sites.get(t.new)
    )
    assert cross_site_bytes == (+surplus).total()


def test_plan_is_sparse_for_large_shard_counts():
    assert len(plan_transfers([10**9] * 10_000, [1] * 12_500)) <= 22_500


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    rows = [(i, generate_prose(i, 5 + i % 20)) for i in range(1200)]
    make_documents_df(spark, rows).repartition(12).write.parquet(
        source_path := str(tmp_path / "old [1] 100%")
    )
    original = Shards.of_files(spark.read.parquet(source_path.replace("[", "\\[")))
    assert len(original.files) == 12 and all(
        "old" in file.uri for (file,) in original.files
    )

    two_shards = reshard(original, [1, 1], str(tmp_path / "two"))
    three_shards = reshard(
        Shards.load(spark, str(tmp_path / "two")), [5, 4, 1], str(tmp_path / "three")
    )
    assert collect_multiset(three_shards.read(), "doc_id", "text") == collect_multiset(
        original.read(), "doc_id", "text"
    )
    sizes = shard_sizes(three_shards)
    assert [size / sum(sizes) for size in sizes] == pytest.approx(
        [0.5, 0.4, 0.1], abs=0.003
    )

    before, after = (
        collect_multiset(shards.read(), "doc_id", "shard")
        for shards in (two_shards, three_shards)
    )
    assert (after - before).total() == pytest.approx(120, abs=15)
    rewritten = [
        file for shard in three_shards.files for file in shard if "/three/" in file.uri
    ]
    assert sum(file.rows for file in rewritten) < 600
    assert [three_shards.files[n][0] for n in (0, 1)] == [
        original.files[n][0] for n in (0, 1)
    ]


def test_reshard_preserves_edge_case_rows_and_columns(odd_docs, output_dir):
    shards = reshard(Shards.of_files(odd_docs), [1] * 40, output_dir)
    stored_df = shards.scan(
        file.uri for shard in shards.files for file in shard
    ).select("row.*")
    assert collect_multiset(stored_df) == collect_multiset(odd_docs)
    assert 0 in shard_sizes(shards)
    with pytest.raises(FileExistsError):
        reshard(shards, [1], output_dir)


def test_of_files_respects_dataframe_filter(odd_docs):
    assert Shards.of_files(odd_docs.filter("doc_id = 4")).read().count() == 1


def test_shards_of_derived_dataframe_are_written_to_output_dir(odd_docs, output_dir):
    ((file,),) = reshard(
        Shards.of_files(odd_docs.filter("doc_id = 4")), [1], output_dir
    ).files
    assert output_dir in file.uri and file.rows == 1


def test_empty_table_returns_empty_shards(no_docs, output_dir):
    assert shard_sizes(reshard(Shards.of_files(no_docs), [1, 1], output_dir)) == [0, 0]
