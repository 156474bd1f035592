"""Tests comparing each operator with a plain Python reference implementation."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, groupby
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, md5

from careloom.operators import spans
from careloom.operators.changes import update_from, update_where
from careloom.operators.cooccurrence import frequent_pairs
from careloom.operators.graph import connected_components, link_by_key, find_roots
from careloom.operators.matching import assign_with_capacity
from careloom.operators.ordering import (
    flag_percent_sample,
    nth_position,
    take_percent_sample,
    with_position,
)
from careloom.operators.picking import earliest_per_key, latest_per_key, top_per_key
from careloom.operators.pruning import filter_by_keys
from careloom.operators.rates import rate_by_group, with_rate
from careloom.operators.reshape import unpivot_codes, with_subtotals
from careloom.operators.running import prior_day_running_totals
from careloom.operators.skew import (
    SALT,
    pairs_with_shared_key,
    salt_hot_keys,
    salted_join,
)
from careloom.operators.tally import RowCounter
from careloom.sources.scratch import materialize
from tests.building import collect_by_key, make_df, collect_sorted_rows
from tests.planning import (
    capture_query_plans,
    create_large_extract_session,
    sum_plan_metric,
    count_join_output_rows,
)

SPAN_SCHEMA = "key int, span_start date, span_end date, value string"


def day(offset: int) -> date:
    return date(2017, 1, 1) + timedelta(days=offset)


@pytest.fixture(scope="module", params=[1, 2, 3])
def versions(request) -> list[tuple]:
    """Generate overlapping spans for many keys, including a hot key and spans with end < start."""
    rng = random.Random(request.param)
    keys = [0] * 300 + [rng.randrange(1, 300) for _ in range(1500)]
    starts = [rng.randrange(40) for _ in keys]
    lengths = [rng.choice([-1, 0, 0, 1, 2, 5, 12, 30]) for _ in keys]
    return [
        (k, day(s), day(s + n), rng.choice("abc"))
        for k, s, n in zip(keys, starts, lengths)
    ]


def group_versions_by_key_and_day(
    versions: list[tuple],
) -> dict[tuple[int, date], list[tuple]]:
    """Map each (key, day) to the versions in effect on that day."""
    active_versions = defaultdict(list)
    for version in versions:
        key, start, end, _ = version
        for offset in range((end - start).days + 1):
            active_versions[key, start + timedelta(days=offset)].append(version)
    return active_versions


def collapse_consecutive_days(labels: dict[tuple[int, date], object]) -> list[tuple]:
    """Collapse consecutive days with the same key and label into (key, start, end, label) spans."""

    def get_run_key(indexed_item):
        index, (key, label_date) = indexed_item
        return key, label_date.toordinal() - index, labels[key, label_date]

    runs = [
        (run_key, list(days))
        for run_key, days in groupby(enumerate(sorted(labels)), get_run_key)
    ]
    return [
        (key, days[0][1][1], days[-1][1][1], label) for (key, _, label), days in runs
    ]


def test_merge_spans_combines_overlapping_and_adjacent_spans(spark, versions):
    merged_df = spans.merge_spans(
        make_df(spark, SPAN_SCHEMA, [*versions, (1, None, day(99), "a")]), ["key"]
    )
    actual = collect_sorted_rows(
        merged_df, "key", "span_start", "span_end", "merged", "previous_end"
    )
    expected = collapse_consecutive_days(
        dict.fromkeys(group_versions_by_key_and_day(versions))
    )
    assert [row[:3] for row in actual] == [run[:3] for run in expected]
    assert sum(row[3] for row in actual) == sum(
        start <= end for _, start, end, _ in versions
    )
    assert all(
        b[4] == (a[2] if a[0] == b[0] else None) for a, b in zip(actual, actual[1:])
    )


def test_resolve_overlaps_prefers_latest_start_then_lowest_value(spark, versions):
    expected_values = {
        key_day: min(
            candidates, key=lambda version: (-version[1].toordinal(), version[3])
        )[3]
        for key_day, candidates in group_versions_by_key_and_day(versions).items()
    }
    timeline_df = spans.resolve_overlaps(
        make_df(spark, SPAN_SCHEMA, versions), "key", "value"
    )
    assert collect_sorted_rows(timeline_df) == collapse_consecutive_days(
        expected_values
    )


@pytest.mark.parametrize("count", [500, 4000])
def test_resolve_overlaps_join_is_linear_for_alternating_open_and_one_day_spans(
    spark, count
):
    open_ended = [(1, day(4 * n), date.max, f"open {n}") for n in range(count)]
    single_day = [(1, day(4 * n + 1), day(4 * n + 1), "brief") for n in range(count)]
    timeline_df = spans.resolve_overlaps(
        make_df(spark, SPAN_SCHEMA, open_ended + single_day), "key", "value"
    )
    actual = set(timeline_df.collect())
    assert len(actual) == 3 * count
    assert {
        (1, day(4 * n + 2), day(4 * n + 3), f"open {n}") for n in range(count - 1)
    } < actual
    assert 0 < count_join_output_rows(timeline_df) <= 10 * count


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = materialize(create_large_extract_session(spark).range(100_000), "rows")
    keys_df = df.filter("id % 50 = 0")
    filtered_df = filter_by_keys(df.groupBy("id").count(), keys_df.union(keys_df), "id")
    assert sorted(filtered_df.collect()) == [(key, 1) for key in range(0, 100_000, 50)]
    assert (
        2000
        <= sum_plan_metric(filtered_df, "Filter", "numOutputRows", "might_contain")
        < 2200
    )
    assert filter_by_keys(df.groupBy("id").count(), keys_df.limit(0), "id").isEmpty()


def test_row_counter_counts_written_rows_including_empty_writes(spark):
    counter = RowCounter()
    materialize(counter.count(spark.range(10), odd=col("id") % 2 == 1), "numbers")
    empty_df = spark.range(10).join(
        spark.range(10).filter("id * id < 0").distinct(), "id"
    )
    materialize(counter.count(empty_df, rows=lit(True)), "nothing")
    assert counter.counts() == {"odd": 5, "rows": 0}


def test_point_in_time_join_adds_active_flags_without_duplicating_rows(spark, versions):
    flags = {f"has_{value}": col("value") == value for value in "ab"}
    timeline_df = spans.flag_timeline(
        make_df(spark, SPAN_SCHEMA, versions), "key", flags
    )
    points = [
        (key, day(offset)) for key in range(0, 305, 5) for offset in range(-1, 75)
    ]
    joined_df = spans.point_in_time_join(
        make_df(spark, "key int, day date", points), timeline_df, ["key"], "day"
    )
    active_versions = group_versions_by_key_and_day(versions)
    assert collect_sorted_rows(joined_df.fillna(False), "key", "day", *flags) == [
        (
            *point,
            *(any(v[3] == value for v in active_versions[point]) for value in "ab"),
        )
        for point in points
    ]


def test_month_spans_include_only_months_whose_first_day_is_covered(spark):
    rows = [
        (1, date(2017, 1, 2), date(2017, 1, 31), None),
        (2, date(2017, 2, 1), date(2017, 2, 1), None),
        (2, date(2017, 2, 20), date(2017, 3, 5), None),
        (3, date(1900, 1, 1), date(9999, 12, 31), None),
        (4, None, date(2017, 6, 1), None),
    ]
    months_df = spans.month_spans(
        make_df(spark, SPAN_SCHEMA, rows), ["key"], day(0), date(2017, 12, 15)
    )
    january = 2017 * 12
    assert collect_sorted_rows(months_df) == [
        (2, january + 1, january + 2),
        (3, january, january + 11),
    ]


def test_per_key_selection_sorts_nulls_lowest_and_returns_whole_rows(spark):
    rows = [(1, None, 9, "x"), (1, 5, 1, "y"), (1, 5, 2, None)]
    df = make_df(spark, "key int, at int, id int, note string", rows)
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["at", "id"])) == [
        (1, 5, 2, None)
    ]
    assert collect_sorted_rows(earliest_per_key(df, ["key"], ["at", "id"])) == [
        (1, None, 9, "x")
    ]
    assert collect_sorted_rows(
        top_per_key(df, ["key"], [desc("id")], 2), "rank", "id"
    ) == [(1, 9), (2, 2)]


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    rows = [(n, n % 3 or None) for n in range(1000)]
    df = make_df(session, "id int, lot int", rows).repartition(5)
    sorted_rows = sorted(rows, key=lambda row: (-(row[1] or 0), row[0]))
    positions = collect_by_key(with_position(df, [desc("lot"), "id"]), "position", "id")
    assert positions == {
        position: row[0] for position, row in enumerate(sorted_rows, 1)
    }


@pytest.mark.parametrize(
    ("rows", "percent"), [(7, 50), (100, 7), (1000, 12.5), (5, 0), (5, 100), (0, 50)]
)
def test_percent_sample_selects_exact_count_of_lowest_hashes(spark, rows, percent):
    keys = sorted(
        map(str, range(rows)), key=lambda key: hashlib.md5(key.encode()).hexdigest()
    )
    df = make_df(spark, "key string", [(key,) for key in sorted(keys)])
    sample_size = math.ceil(rows * Decimal(str(percent)) / 100)
    sample = collect_sorted_rows(
        take_percent_sample(df, "key", percent), "position", "key"
    )
    assert sample == list(enumerate(keys[:sample_size], 1))
    flags = collect_by_key(
        flag_percent_sample(df, "key", percent, max_sorted=1), "key", "taken"
    )
    assert flags == {key: index < sample_size for index, key in enumerate(keys)}


def test_percent_sample_sorts_only_the_boundary_bucket(spark):
    df = spark.range(50_000).selectExpr("string(id) AS key")
    df_class = type(df)
    with patch.object(
        df_class, "orderBy", autospec=True, side_effect=df_class.orderBy
    ) as sort_spy:
        plan = capture_query_plans(lambda: flag_percent_sample(df, "key", 33.3))
    assert [call.args[0].count() < 50 for call in sort_spy.call_args_list] == [True]
    assert "Exchange" not in plan and "Sort" not in plan
    sample_df = flag_percent_sample(df, "key", 33.3).filter("taken").drop("taken")
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        df.orderBy(md5("key")).limit(16_650)
    )


def test_nth_position_counts_across_blocks(spark):
    rows = [("hot" if n % 3 else "cold", n) for n in range(1, 100)] + [("tiny", 100)]
    result_df = nth_position(
        make_df(spark, "key string, position long", rows), "key", 20, block_size=8
    )
    assert collect_sorted_rows(result_df) == [("cold", 60, 33), ("hot", 29, 66)]


def test_tiling_a_hot_key_preserves_all_pairs(spark):
    members = [(n, "large") for n in range(60)] + [(n, "small") for n in (0, 1, 70)]
    pairs_df = pairs_with_shared_key(
        make_df(spark, "id int, key string", members), tile_rows=7
    )
    expected = {
        (a, b)
        for a, key_a in members
        for b, key_b in members
        if key_a == key_b and a < b
    }
    assert collect_sorted_rows(pairs_df) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(
        spark, "id int, key int", [(n, [0, None, n][n % 3]) for n in range(3000)]
    )
    lookup_df = make_df(
        spark, "key int, label int", [(0, -1), *((n, n) for n in range(0, 3000, 2))]
    )
    joined_df = salted_join(df, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_with_minimal_lookup_replication(spark):
    df = make_df(
        spark, "id int, key int", [(n, n if n % 3 else 0) for n in range(30_000)]
    )
    salted_df, lookup_df = salt_hot_keys(df, df.select("key").distinct(), ["key"], "id")
    assert (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
        < 10_000 / 3
    )
    assert lookup_df.filter(col(SALT) == 1).count() <= 100


def test_find_roots_handles_deep_chains_and_excludes_cycles(spark):
    deep_chain = [(n, n - 1) for n in range(1, 70)]
    other_edges = [
        (100, None),
        (101, 100),
        (102, 100),
        (200, 200),
        (300, 301),
        (301, 300),
        (302, 301),
    ]
    roots_df = find_roots(
        make_df(spark, "node long, parent long", deep_chain + other_edges)
    )
    expected = {n: (1, n - 1) for n in range(1, 70)} | {
        100: (100, 0),
        101: (100, 1),
        102: (100, 1),
    }
    assert collect_by_key(roots_df, "node", "top", "depth") == expected


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1200), 200)
    star_edges = [(999, leaf) for leaf in range(900, 990)]
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    edges = [*zip(path, path[1:]), *star_edges, *random_edges, (5000, 5000)]
    labels = {node: node for a, b in edges if a != b for node in (a, b)}
    while mismatched_edges := [
        (a, b) for a, b in edges if labels.get(a) != labels.get(b)
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_by_key(components_df, "node", "component") == labels


def test_link_by_key_emits_one_edge_per_row_instead_of_all_pairs(spark):
    rows = [
        *((n, "crowded") for n in range(1, 500)),
        (700, "alone"),
        (8, None),
        (9, None),
    ]
    df = make_df(spark, "node long, key string", rows)
    assert collect_sorted_rows(link_by_key(df)) == [(1, n) for n in range(2, 500)]


@pytest.mark.parametrize("capacity", [1, 12])
def test_parallel_assignment_matches_sequential_greedy_assignment(spark, capacity):
    rng = random.Random(capacity)
    pairs = sorted({(rng.randrange(90), rng.choice("aaaabbcdef")) for _ in range(220)})
    rng.shuffle(pairs)
    expected = {}
    group_sizes = Counter()
    attempts = Counter()
    for member, group in pairs:
        attempts[member] += 1
        if member not in expected and group_sizes[group] < capacity:
            expected[member] = (group, attempts[member])
            group_sizes[group] += 1
    rows = [(*pair, rank) for rank, pair in enumerate(pairs)]
    candidates_df = make_df(spark, "member int, team string, place int", rows)
    assignments_df = assign_with_capacity(
        candidates_df, "member", "team", ["place"], capacity
    )
    assert collect_by_key(assignments_df, "member", "team", "choice") == expected


@pytest.mark.parametrize("min_owners", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, min_owners):
    rng = random.Random(3)
    sizes = [40, 38, 35, 30, 9, 8, 5, 4, *(rng.randint(1, 3) for _ in range(40))]
    baskets = [rng.sample(range(45), size) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    df = make_df(spark, "owner long, items array<int>", list(enumerate(baskets)))
    assert collect_sorted_rows(frequent_pairs(df, min_owners, strip_width=4)) == [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            pytest.approx(n * len(baskets) / item_counts[a] / item_counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= min_owners
    ]


_NULLABLE_INT_STRATEGY = st.none() | st.integers(0, 3)


@given(
    rows=st.lists(st.tuples(st.integers(0, 6), _NULLABLE_INT_STRATEGY), min_size=8),
    changes=st.dictionaries(st.integers(0, 9), _NULLABLE_INT_STRATEGY, min_size=3),
)
def test_update_from_preserves_all_rows_and_can_write_nulls(spark, rows, changes):
    target_df, updates_df = (
        make_df(spark, "key int, value int", r) for r in (rows, list(changes.items()))
    )
    expected = Counter((key, changes.get(key, value)) for key, value in rows)
    for key_repeats in (False, True):
        assert (
            Counter(
                collect_sorted_rows(
                    update_from(target_df, updates_df, "key", key_repeats)
                )
            )
            == expected
        )


def test_update_where_reads_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    swapped_df = update_where(df, col("a") < 3, {"a": col("b"), "b": col("a")})
    assert collect_sorted_rows(swapped_df) == [(None, 7), (2, 1), (5, 6)]


def test_unpivot_codes_preserves_array_positions(spark):
    df = make_df(
        spark,
        "id int, slots array<string>",
        [(1, [" a", "", None, "A", "b"]), (2, None)],
    )
    assert collect_sorted_rows(unpivot_codes(df, "slots")) == [
        (1, 1, "A"),
        (1, 4, "A"),
        (1, 5, "B"),
    ]
    assert collect_sorted_rows(unpivot_codes(df, "slots", distinct=True)) == [
        (1, "A"),
        (1, "B"),
    ]


def test_subtotals_distinguish_null_group_from_total_and_count_distinct_exactly(spark):
    df = make_df(spark, "site string, id int", [("x", 1), (None, 1), (None, 2)])
    totals_df = with_subtotals(df, ["site"], [count_distinct("id").alias("ids")])
    assert collect_sorted_rows(totals_df) == [("(all)", 2), ("(none)", 2), ("x", 1)]


def test_running_totals_exclude_current_day(spark):
    events = [
        (1, day(0), 2),
        (1, day(0), 3),
        (1, day(1), None),
        (1, day(5), 7),
        (2, day(1), 1),
    ]
    totals_df = prior_day_running_totals(
        make_df(spark, "key int, day date, n int", events), "key"
    )
    assert collect_sorted_rows(totals_df) == [
        (1, day(0), 0),
        (1, day(1), 5),
        (1, day(5), 5),
        (2, day(1), 0),
    ]


def test_with_rate_parses_string_columns(spark):
    cases = {
        ("17", "54"): "31.48%",
        ("1", "800"): "0.13%",
        ("-1", "4"): "-25.00%",
        ("-1", "9999999"): "0.00%",
        (" 2000000 ", "4000000"): "50.00%",
        **dict.fromkeys(
            [("1", "0"), ("1", "-4"), ("1", "x"), ("1", None), ("1e1", "20")]
        ),
    }
    rates_df = with_rate(
        make_df(spark, "a string, b string", list(cases)), "a", "b", symbol=True
    )
    assert {
        (a, b): text
        for a, b, text in collect_sorted_rows(rates_df, "a", "b", "percent_text")
    } == cases


def test_rate_by_group_sums_mixed_numeric_types_and_skips_rows_with_nulls(spark):
    rows = [
        ("x", 1.0, 1),
        ("x", 1e11, 8 * 10**11 + 7),
        ("x", None, 50),
        ("y", 3.0, None),
    ]
    rates_df = rate_by_group(
        make_df(spark, "key string, a double, b long", rows), ["key"], "a", "b"
    )
    assert collect_sorted_rows(rates_df) == [
        ("x", 2, Decimal("12.50"), "12.50"),
        ("y", 0, None, None),
    ]
