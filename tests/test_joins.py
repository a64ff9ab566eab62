import random
from collections import Counter
from itertools import pairwise

import pytest

from chronomart.functions.clock import END_OF_TIME, START_OF_TIME
from chronomart.operators.asof import join_as_of
from chronomart.operators.joins import IdFilter, hot_keys, join_lookup, salt_hot_keys
from chronomart.session import create_literal_df
from tests.support import collect_multiset, march, get_physical_plan

SKEWED_ROWS = [(n, (7, None, n)[n % 3]) for n in range(900)]


@pytest.fixture
def skewed(spark):
    return create_literal_df(spark, SKEWED_ROWS, "id BIGINT, key BIGINT")


@pytest.fixture
def names(spark):
    return spark.range(500).selectExpr("id AS key", "string(id) AS name")


def test_salting_splits_hot_keys_and_nulls_into_small_buckets(
    skewed, names, as_if_large
):
    assert set(hot_keys(skewed, "key")) == {7, None}
    salted_df, _, join_keys = salt_hot_keys(skewed, names, "key", "id")
    assert max(collect_multiset(salted_df, *join_keys).values()) < len(SKEWED_ROWS) / 20


def test_lookup_join_does_not_drop_or_duplicate_rows(skewed, names, at_both_sizes):
    expected = Counter(
        (n, str(key) if key in range(500) else None) for n, key in SKEWED_ROWS
    )
    assert (
        collect_multiset(
            join_lookup(skewed, names, "key", spread_by="id"), "id", "name"
        )
        == expected
    )
    unmatched_df = join_lookup(skewed, names, "key", spread_by="id", how="left_anti")
    assert collect_multiset(unmatched_df, "id") == Counter(
        (n,) for n, name in expected if name is None
    )


@pytest.mark.parametrize("scattered, shuffles", [(150, False), (1000, True)])
def test_id_filter_stays_selective_at_ten_times_max_ids(
    spark, as_if_large, scattered, shuffles
):
    df = spark.range(-50_000, 50_000).selectExpr("-id AS other", "id")
    ids = [
        *random.Random(1).sample(range(-50_000, 40_000), scattered),
        *range(48_000 + scattered, 50_000),
    ]
    ids_df = create_literal_df(spark, zip([*ids, *ids[:9], None, 2**62]), "id BIGINT")
    exact_matches = Counter((-n, n) for n in ids)
    assert collect_multiset(IdFilter(ids_df, "id").apply(df)) == exact_matches
    filtered_df = IdFilter(ids_df, "id", max_ids=200).apply(df)
    assert collect_multiset(filtered_df) >= exact_matches and collect_multiset(
        filtered_df
    ).total() <= 2 * len(ids)
    assert (
        "hashpartitioning(id"
        in get_physical_plan(filtered_df).split("BroadcastExchange")[0]
    ) == shuffles


def test_both_as_of_join_strategies_end_interval_at_next_valid_from(
    spark, at_both_sizes
):
    intervals = [
        (1, 1, 10, "a"),
        (1, 2, 5, "b"),
        (2, 1, 4, "short"),
        (2, 1, 9, "long"),
        (2, 1, 9, "long"),
    ]
    intervals += [(3, 1, 9, "twin"), (3, 1, 9, "other twin"), (3, 2, 1, "inverted")]
    versions = [
        (key, march(start), march(end), label) for key, start, end, label in intervals
    ]
    events = [(key, march(day)) for key in (1, 2, 3) for day in (1, 3, 8)]

    def get_joined_labels(version_rows):
        history_df = create_literal_df(
            spark,
            version_rows,
            "key INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, v STRING",
        )
        events_df = create_literal_df(spark, events, "key INT, at TIMESTAMP_NTZ")
        return [
            row.v
            for row in join_as_of(events_df, history_df, "key", "at", spread_by="at")
            .sort("key", "at")
            .collect()
        ]

    actual = get_joined_labels(versions)
    assert actual[:6] == ["a", "b", None, "long", "long", "long"]
    assert actual[6:] in (
        ["twin"] * 3,
        ["other twin"] * 3,
    ) and actual == get_joined_labels(versions[::-1])


def test_as_of_join_matches_brute_force_search(spark, at_both_sizes):
    rng, versions = random.Random(1), []
    for key in range(12):
        boundaries = sorted(
            march(1, rng.randrange(200)) for _ in range(80 if key == 0 else key)
        )
        intervals = pairwise([START_OF_TIME, *boundaries, END_OF_TIME])
        versions += [
            (key, *interval, f"{key}.{n}")
            for n, interval in enumerate(intervals)
            if rng.random() < 0.85
        ]
    versions.append((None, START_OF_TIME, END_OF_TIME, "no key"))
    timestamps = [
        None,
        START_OF_TIME,
        END_OF_TIME,
        *(march(1, hour / 2) for hour in range(-10, 420)),
    ]
    events = [
        (n, rng.choice([0, None, n % 14]), timestamps[n % len(timestamps)])
        for n in range(3000)
    ]

    def find_expected_label(key, ts):
        if key is None or ts is None:
            return None
        return next(
            (
                label
                for k, start, end, label in versions
                if k == key and start <= ts < end
            ),
            None,
        )

    joined_df = join_as_of(
        create_literal_df(spark, events, "id INT, key INT, at TIMESTAMP_NTZ"),
        create_literal_df(
            spark,
            versions,
            "key INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, v STRING",
        ),
        "key",
        "at",
        spread_by="id",
    )
    assert collect_multiset(joined_df) == Counter(
        (n, key, ts, find_expected_label(key, ts)) for n, key, ts in events
    )


def test_clustered_ids_are_filtered_exactly_without_shuffle(spark, as_if_large):
    ids = [
        -(2**63),
        2**63 - 1,
        *(start + n for start in range(-9000, 9000, 1000) for n in range(0, 99, 2)),
    ]
    other_ids = [None, *set(range(-10_000, 10_000)).difference(ids)]
    df = create_literal_df(spark, zip(ids + other_ids), "id BIGINT")
    ids_df = create_literal_df(spark, zip([*ids, None]), "id BIGINT")
    for max_ids, expect_shuffle in [(100, False), (10, True)]:
        id_filter = IdFilter(ids_df, "id", max_ids=max_ids)
        assert (
            "SortMergeJoin" in get_physical_plan(id_filter.apply(df))
        ) == expect_shuffle
        assert collect_multiset(id_filter.apply(df)) == Counter(zip(ids))
        assert collect_multiset(id_filter.exclude(df)) == Counter(zip(other_ids))
