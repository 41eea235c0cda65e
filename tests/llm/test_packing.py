import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from acquaint.llm.packing import CHUNK_SIZE, pack, unpack
from acquaint.llm.tallies import Level, KeyCounts, decode_totals

NEAR_POWERS_OF_TWO = [
    2**bits + offset for bits in range(64) for offset in (-1, 0)
] + [2**64 - 1]
NUMBERS = (
    st.integers(0, 3) | st.integers(0, 2**64 - 1) | st.sampled_from(NEAR_POWERS_OF_TWO)
)
RUNS = st.lists(st.lists(NUMBERS, max_size=20), max_size=5)


def pack_runs(runs: list[list[int]]) -> pa.Array:
    return pack(
        np.array(sum(runs, []), np.uint64), np.array([len(run) for run in runs], int)
    )


@settings(deadline=None)
@given(RUNS, RUNS)
def test_runs_round_trip_when_reordered_and_concatenated(first, second):
    numbers, lengths = unpack(
        pa.chunked_array([pack_runs(second)[::-1], pack_runs(first)])
    )
    expected = second[::-1] + first
    assert numbers.tolist() == sum(expected, [])
    assert lengths.tolist() == [len(run) for run in expected]


def test_runs_longer_than_chunk_size_round_trip():
    rng = np.random.default_rng(1)
    lengths = np.array([3 * CHUNK_SIZE, 0, *rng.integers(0, 300, 1000)])
    numbers = rng.zipf(1.3, lengths.sum()).astype(np.uint64)
    actual_numbers, actual_lengths = unpack(pack(numbers, lengths))
    assert np.array_equal(actual_numbers, numbers) and np.array_equal(
        actual_lengths, lengths
    )


def test_request_size_barely_grows_with_partition_count():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**64, 200_000, np.uint64))
    counts = rng.zipf(2.5, len(keys)) * (rng.random(len(keys)) < 0.8)
    few_requests, many_requests = (
        Level.first(num_partitions).ask(0, 0, keys, counts)
        for num_partitions in (2, 1000)
    )
    assert many_requests.nbytes < 1.05 * few_requests.nbytes
    key_counts = KeyCounts(pa.table(many_requests))
    assert np.array_equal(key_counts.keys, keys)
    assert np.array_equal(decode_totals(key_counts.answers()), counts)
