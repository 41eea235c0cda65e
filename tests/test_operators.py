"""Compare the operators with brute-force results, using thresholds low enough to split hot keys."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from acquaint.operators.ancestry import find_roots, with_ancestors
from acquaint.operators.asof import as_of_join
from acquaint.operators.cooccurrence import count_cooccurrences
from acquaint.operators.ordered import with_running_totals, with_previous_row
from acquaint.operators.periods import mark_periods
from acquaint.operators.ranking import top_n_per_group
from acquaint.operators.salting import salted_join
from acquaint.operators.sessions import summarise_sessions
from acquaint.operators.versions import latest_per_key
from tests.support import at, to_multiset, get_executed_plan, collect_multiset, settings

START = at("2024-03-10")


@pytest.fixture(autouse=True)
def planned_as_for_large_tables(spark):
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def chance():
    return random.Random(1)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.withColumn("_task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_latest_per_key_preserves_nulls(spark):
    df = spark.sql(
        "VALUES (1, 1, 'old'), (1, 2, NULL), (1, 2, NULL) AS t (id, version, text)"
    )
    assert collect_multiset(latest_per_key(df, ["id"], ["version"])) == to_multiset(
        (1, 2, None)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, how):
    fact_df = spark.range(5000).selectExpr(
        "id", "if(id < 4500, 0, nullif(id % 50, 7)) AS key"
    )
    dim_df = spark.range(40).selectExpr("id AS key", "-id AS detail")
    joined_df = salted_join(fact_df, dim_df, ["key"], how, rows_per_slice=50)
    columns = ["key", "id", "detail"]
    assert collect_multiset(joined_df, *columns) == collect_multiset(
        fact_df.join(dim_df, "key", how), *columns
    )
    assert largest_task_share(joined_df) < 0.25


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    top_n_df = top_n_per_group(df, ["side"], [desc("id")], 2, "place")
    assert collect_multiset(top_n_df) == to_multiset(
        (98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_n_df)


def test_running_totals_accumulate_across_range_partitions(spark, chance):
    rows = [
        (row_id, chance.choice([5, 5, chance.randrange(100)])) for row_id in range(500)
    ]
    df = spark.createDataFrame(rows, "id int, value int")
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(value for _, value in rows))
    expected = [
        (*row, i + 1, running_totals[i], 500, running_totals[-1])
        for i, row in enumerate(rows)
    ]
    assert collect_multiset(
        with_running_totals(df, [desc("value"), "id"], "value")
    ) == to_multiset(*expected)


@pytest.mark.parametrize(
    "hot_above", [1, 100, 10_000], ids=["all hot", "two hot", "none hot"]
)
def test_previous_row_is_found_across_range_partitions(spark, chance, hot_above):
    rows = [
        (chance.choice([None, 5, 5, chance.randrange(10)]), step) for step in range(500)
    ]
    last_step_by_key, expected = {}, []
    for key, step in rows:
        expected.append((key, step, last_step_by_key.get(key)))
        last_step_by_key[key] = step
    df = spark.createDataFrame(rows + rows[:50], "key int, step int")
    lagged_df = with_previous_row(df, "key", ["step"], hot_above)
    assert collect_multiset(lagged_df, "key", "step", "previous.step") == to_multiset(
        *expected
    )


def test_previous_row_uses_single_shuffle_without_hot_keys(spark):
    df = spark.range(8000).selectExpr("id % 100 AS key", "id")
    plan = get_executed_plan(with_previous_row(df, "key", ["id"]))
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


@pytest.mark.parametrize(
    "hot_above", [1, 100, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_periods_are_independent_of_hot_key_threshold(spark, chance, hot_above):
    rows, expected = [], []
    for key, count in enumerate([400, 30, 30, 2]):
        points = [
            (time, chance.choice([None, *"aaab"])) for time in [None, *range(count)]
        ]
        rows += [(key, *point) for point in points]
        changes = [next(run) for _, run in groupby(points, lambda point: point[1])]
        end_times = [time for time, _ in changes[1:]] + [None]
        periods = [
            (*change, end) for change, end in zip(changes, end_times) if change[1]
        ]
        expected += [
            (key, time, state, n, end)
            for n, (time, state, end) in enumerate(periods, 1)
        ]
    df = spark.createDataFrame(rows, "key int, time int, state string")
    marked_rows = mark_periods(df, "key", "time", "state", hot_above).collect()
    assert to_multiset(*[row[:3] for row in marked_rows]) == to_multiset(*rows)
    assert to_multiset(
        *[row for row in marked_rows if row.period_number]
    ) == to_multiset(*expected)


def test_ordered_operators_distribute_single_key_across_partitions(spark):
    df = spark.range(8000).selectExpr("0 AS key", "id")
    assert largest_task_share(with_previous_row(df, "key", ["id"])) < 0.25
    assert largest_task_share(with_running_totals(df, ["id"], "id")) < 0.25


def test_as_of_join_finds_latest_entry_at_or_before_each_row(spark, chance):
    def generate_rows(count):
        keys = [None, 1, 1, 1, 2, 3]
        times = [None, *range(40)]
        return [(n, chance.choice(keys), chance.choice(times)) for n in range(count)]

    def find_latest_entry(key, time):
        candidates = [
            (since, entry_id)
            for entry_id, entry_key, since in history
            if None not in (key, time, since) and entry_key == key and since <= time
        ]
        return max(candidates, default=None)

    rows = generate_rows(300) * 2
    history = generate_rows(100)
    joined_df = as_of_join(
        spark.createDataFrame(rows, "id int, key int, time int"),
        spark.createDataFrame(history, "id int, key int, since int"),
        key="key",
        at="time",
        history_order=["since", "id"],
        into="entry",
    )
    assert collect_multiset(joined_df) == to_multiset(
        *[(n, key, time, find_latest_entry(key, time)) for n, key, time in rows]
    )


@pytest.mark.parametrize(
    "hot_above", [1, 200, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_sessions_are_independent_of_hot_key_threshold(spark, chance, hot_above):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    rows, expected = [], Counter()
    for key, count in enumerate([600, 50, 50, 1]):
        time = session_start = START
        for event_id in range(count):
            rows += [(key, event_id, time)] * chance.choice([1, 1, 2])
            expected[key, session_start] += 1
            idle_time = chance.choice(
                [0 * gap, epsilon, gap / 3, gap - epsilon, gap, gap + epsilon, 2 * gap]
            )
            time += idle_time
            session_start = time if idle_time > gap else session_start
    rows += [(None, 0, START), (0, -1, None)]
    events_df = spark.createDataFrame(rows, "key int, id int, time timestamp_ntz")
    sessions_df = summarise_sessions(
        events_df, "key", "time", gap, [F.count("*")], hot_above
    )
    assert collect_multiset(sessions_df) == to_multiset(
        *[(*session, size) for session, size in expected.items()]
    )


def test_find_roots_handles_long_chains_cycles_and_missing_parents(spark, chance):
    parents = {n: n - 1 for n in range(1, 1200)}
    parents |= {2000 + n: 2000 + (n + 1) % 64 for n in range(64)}
    parents |= {3000: 3000, 3001: 3000, 3002: 2005, 3003: None}
    parents |= {
        n: chance.choice([None, 9999, *range(4000, 4200)]) for n in range(4000, 4200)
    }

    def find_root_and_depth(node):
        path = {node: None}
        while (node := parents[node]) in parents:
            if node in path:
                return None, None
            path[node] = None
        return list(path)[-1], len(path) - 1

    nodes_df = spark.createDataFrame(parents.items(), "id bigint, parent bigint")
    assert collect_multiset(find_roots(nodes_df, "id", "parent")) == to_multiset(
        *[(n, *find_root_and_depth(n)) for n in parents]
    )


def test_with_ancestors_traverses_long_chains_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 100)} | {
        200 + n: 200 + (n + 1) % 9 for n in range(9)
    }
    nodes_df = spark.createDataFrame(
        [*parents.items(), (300, 204), (301, 301)], "id int, parent int"
    )
    seed_df = spark.createDataFrame(
        [(70,), (30,), (300,), (300,), (999,), (None,)], "id int"
    )
    result_df = with_ancestors(seed_df, nodes_df, "id", "parent")
    assert collect_multiset(result_df) == to_multiset(
        *[(n,) for n in [*range(71), *range(200, 209), 300, 999]]
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
@pytest.mark.parametrize(
    "items_per_tile", [1, 8], ids=["more giants than bits", "four giants"]
)
def test_cooccurrence_counts_are_exact(spark, chance, min_shared, items_per_tile):
    basket_sizes = [60, 50, 40, 30, *[chance.randint(1, 6) for _ in range(120)]]
    rows = [
        (n, item)
        for n, size in enumerate(basket_sizes)
        for item in chance.sample(range(70), size)
    ]
    baskets = [
        sorted(item for _, item in basket_rows)
        for _, basket_rows in groupby(rows, lambda row: row[0])
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for _, item in rows)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    basket_items_df = spark.createDataFrame(rows, "basket int, item int")
    assert collect_multiset(
        count_cooccurrences(basket_items_df, min_shared, items_per_tile)
    ) == to_multiset(*expected)


@pytest.mark.parametrize("giants", [1, 3])
def test_oversized_baskets_are_counted_without_enumerating_all_pairs(spark, giants):
    """The oversized baskets hold 500,000 items in total, which would expand to over 10 ** 10 pairs."""
    basket_expr = f"explode(array(-1 - (id div 2) % {giants}, id div 2)) AS basket"
    basket_items_df = spark.range(500_000).selectExpr(basket_expr, "id AS item")
    result_df = (
        count_cooccurrences(basket_items_df, 2)
        .groupBy(expr("item_b - item_a"), "shared")
        .count()
    )
    assert collect_multiset(result_df) == to_multiset((1, 2, 250_000))
