"""Tests for the generic operators against standard window semantics and brute-force references."""

import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from matchlake.operators import ordered
from matchlake.operators import similarity
from matchlake.operators.graph import Graph, connected_components
from matchlake.operators.ordered import SkewAwareGroups
from matchlake.operators.similarity import find_similar_pairs
from matchlake.operators.skew import HotKeys, null_safe_lookup_join
from matchlake.session import HOT_GROUP_ROWS, copy_session
from tests.brute_force import close_pairs, find_connected_components
from tests.builders import frame, collect_sorted_rows

fast_settings = settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@fast_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 1, 1, 2, 3, None]), st.none() | st.integers(-9, 9)
        )
    )
)
def test_window_measures_are_correct_across_segments(spark, as_if_large, pairs):
    df = frame(
        spark, "k INT, v INT, t INT", [(*pair, -i) for i, pair in enumerate(pairs * 3)]
    )
    windowed_df = SkewAwareGroups(df, "k").scan(
        df,
        ["t DESC"],
        number=ordered.position(),
        total=ordered.running_sum("coalesce(v, 0)"),
        before=ordered.lag_value("v"),
        after=ordered.lead_value("v"),
        known=ordered.last_non_null("v"),
        recent=ordered.trailing_values("t", 4),
        size=ordered.group_size(),
        highest=ordered.group_max("v"),
    )
    actual = collect_sorted_rows(windowed_df)
    assert len(actual) == 3 * len(pairs)
    for key, _, time, *measures in actual:
        group = [(v, -i) for i, (k, v) in enumerate(pairs * 3) if k == key]
        values, row_number = [v for v, _ in group], sum(t >= time for _, t in group)
        non_null_values = [v for v in values[:row_number] if v is not None]
        assert measures == [
            row_number,
            sum(non_null_values),
            [None, *values][row_number - 1],
            [*values, None][row_number],
            [None, *non_null_values][-1],
            [t for _, t in group[:row_number]][-4:],
            len(group),
            max((v for v in values if v is not None), default=None),
        ]


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_global_row_numbering_is_range_partitioned(spark, configure, size):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = ordered.with_global_row_number(
        spark.range(size).repartition(5), ["id DESC"], "n", first=11
    )
    assert collect_sorted_rows(numbered_df) == [(i, 10 + size - i) for i in range(size)]
    max_partition_rows = (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert (max_partition_rows or 0) <= max(size / 4, 1)


def test_hot_key_count_is_bounded_by_shuffle_partitions(spark, configure):
    configure({HOT_GROUP_ROWS: 1, "spark.sql.shuffle.partitions": 3})
    df = spark.range(100).selectExpr("int(sqrt(id)) AS k")
    assert collect_sorted_rows(df.filter(HotKeys(df, ["k"]).test()).distinct()) == [
        (7,),
        (8,),
        (9,),
    ]


def test_lookup_join_matches_null_keys(spark):
    left_df = frame(spark, "k INT", [(1,), (2,), (None,)])
    lookup_df = frame(spark, "k INT, fact STRING", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(null_safe_lookup_join(left_df, lookup_df, ["k"])) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_copied_session_inherits_config_and_isolates_changes(spark, configure):
    configure({HOT_GROUP_ROWS: 7})
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    copied_session = copy_session(spark)
    assert copied_session.conf.get(HOT_GROUP_ROWS) == "7"
    copied_session.conf.set(HOT_GROUP_ROWS, 8)
    assert spark.conf.get(HOT_GROUP_ROWS) == "7"


def test_high_degree_node_spans_partitions_and_survives_cache_eviction(
    spark, as_if_large
):
    edges_df = spark.range(1, 1001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (source, target)"
    )
    with Graph(edges_df) as graph:
        nodes_df = graph.nodes(degree="count(*)")
        edge_partitions_df = graph.visit(nodes_df).withColumn(
            "task", spark_partition_id()
        )
        assert (
            len(
                collect_sorted_rows(
                    edge_partitions_df.filter("source = 0").select("task").distinct()
                )
            )
            > 1
        )
        spark.catalog.clearCache()
        actual = collect_sorted_rows(graph.gather(nodes_df, nearby="degree"))
    assert actual == [(0, 1000, 1000), *((node, 1, 1000) for node in range(1, 1001))]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1000, n) for n in range(900, 960)),
        (2000, 2000),
    ]
    nodes = sorted({*itertools.chain(*edges), 3000})
    components_df = connected_components(
        frame(spark, "node BIGINT", zip(nodes)),
        frame(spark, "a BIGINT, b BIGINT", edges * 2),
    )
    expected = find_connected_components(nodes, edges)
    assert collect_sorted_rows(components_df) == [
        (node, min(component), len(component)) for node, component in expected.items()
    ]


def generate_mutations(rng, text, count):
    """Yield ``count`` variants of ``text``, each with up to three random edits."""
    for _ in range(count):
        chars = list(text)
        for _ in range(rng.randrange(4)):
            index = rng.choice([0, len(chars), rng.randrange(len(chars) + 1)])
            chars[index : index + rng.randrange(2)] = rng.choices(
                "abé🦊", k=rng.randrange(2)
            )
        yield "".join(chars)


@pytest.mark.parametrize("large", [False, True])
def test_similar_pairs_are_exactly_those_within_edit_distance_two(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(large)
    texts = ["a" * 33, "a" * 31, "a" * 35]
    for length in (1, 3, 12, 30, 31, 32, 33, 34, 35, 60, 300):
        texts += generate_mutations(rng, "".join(rng.choices("abcd", k=length)), 25)
    # Enough long texts share this suffix that their coarse blocking keys produce oversized blocks.
    suffix = " Amalgamated Works and Social Club"
    texts += [
        "".join(rng.choices("abcdef", k=rng.randrange(2, 6))) + suffix
        for _ in range(150)
    ]
    pairs_df = find_similar_pairs(
        frame(spark, "id BIGINT, text STRING", enumerate(texts))
    )
    assert collect_sorted_rows(pairs_df) == close_pairs(dict(enumerate(texts)))


def test_oversized_blocks_of_long_texts_do_not_drop_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_CROWDED", 2)
    rng, texts = random.Random(4), []
    for base_text in ("a" * 40, "ab" * 70, "".join(rng.choices("abcd", k=160))):
        texts += generate_mutations(rng, base_text, 20)
    pairs_df = find_similar_pairs(
        frame(spark, "id BIGINT, text STRING", enumerate(texts))
    )
    assert collect_sorted_rows(pairs_df) == close_pairs(dict(enumerate(texts)))


def test_blocking_key_count_is_bounded_for_texts_with_long_common_prefix(spark):
    rng = random.Random(6)
    prefix = "".join(rng.choices("abcdefgh", k=792))
    names = [(n, prefix + "".join(rng.choices("stuvwxyz", k=8))) for n in range(40)]
    keys_df = similarity._keys(frame(spark, "text_id BIGINT, text STRING", names))
    assert keys_df.count() < 1000 * len(names)


def test_candidate_pairs_for_hot_key_are_distributed_across_tasks(spark):
    names = [(n, f"club {chr(0x4E00 + n)}") for n in range(1500)]
    keys_df = similarity._keys(frame(spark, "text_id BIGINT, text STRING", names))
    [hot_key_row] = keys_df.groupBy("key").count().orderBy(desc("count")).take(1)
    pairs_df = similarity._find_candidate_pairs(
        keys_df.filter(f"key = {hot_key_row.key}")
    )
    pairs_per_task = [
        n
        for n, in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(pairs_per_task) == 1500 * 1499 // 2
    assert max(pairs_per_task) < sum(pairs_per_task) / 3
