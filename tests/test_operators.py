"""Test that the scale-out operators match their simple reference implementations."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    ntile,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from nightledger.functions.money import ratio
from nightledger.operators import ordered
from nightledger.operators.components import connected_components
from nightledger.operators.intervals import overlap_join
from nightledger.operators.joins import splittable_join
from nightledger.operators.sweep import split_earliest, sweep_groups
from tests.support import get_final_plan, collect_sorted, settings

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def lopsided(spark):
    """Return 2,000 skewed rows with ties and nulls, more than half of which share one key."""
    return spark.range(2000).selectExpr(
        "id",
        "IF(pmod(hash(id), 5) < 3, 50, pmod(hash(id, 1), 100)) AS key",
        "pmod(hash(id, 2), 3) AS score",
        "IF(id BETWEEN 500 AND 1500, NULL, pmod(hash(id, 3), 1000)) AS value",
    )


def test_ordered_group_measures_match_window_functions(lopsided):
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    result = ordered.ordered_groups(lopsided, "key", ["id"]).measure(
        number=ordered.position(),
        total=ordered.running_sum(value),
        lowest=ordered.running_min(value),
        highest=ordered.running_max(value),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
    )
    window_exprs = [row_number(), F.sum(value), F.min(value), F.max(value)]
    window_exprs += [lag(struct(value)), lead(struct(value))]
    assert collect_sorted(result.rows) == collect_sorted(
        lopsided.select("*", *(f.over(window) for f in window_exprs))
    )


def test_row_numbering_splits_hot_key_across_partitions(lopsided):
    numbered = ordered.ordered_groups(lopsided, "key", ["id"]).measure(
        number=ordered.position()
    )
    partition_counts = (
        numbered.rows.groupBy("key", spark_partition_id()).count().collect()
    )
    hot_key_counts = [count for key, _, count in partition_counts if key == 50]
    assert max(hot_key_counts) < 0.7 * sum(hot_key_counts)


def test_with_rank_handles_ties_across_partitions(lopsided):
    expected_rank = rank().over(Window.partitionBy("key").orderBy(desc("score")))
    ranked_df = ordered.with_rank(lopsided, "key", "score", "id", "rank")
    assert collect_sorted(ranked_df) == collect_sorted(
        lopsided.select("*", expected_rank)
    )


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 4), (3, 4), (4, 4), (1001, 4), (1999, 7)]
)
def test_with_tile_matches_ntile(lopsided, count, tiles):
    df = lopsided.filter(col("id") < count)
    order_by = [desc("score"), "id"]
    expected_tile = ntile(tiles).over(Window.orderBy(*order_by))
    tiled_df = ordered.with_tile(df, order_by, tiles, "tile")
    assert collect_sorted(tiled_df) == collect_sorted(df.select("*", expected_tile))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_matches_builtin_join(lopsided, how):
    counts_df = (
        lopsided.groupBy(col("value").cast("int").alias("value"))
        .count()
        .filter("count > 1")
    )
    joined_df = splittable_join(lopsided, counts_df, ["value"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        lopsided.join(counts_df, "value", how).select(joined_df.columns)
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, lopsided):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    df = lopsided.repartition(8)
    counts_df = df.groupBy("key").count()
    with settings(spark, skew_conf):
        assert "skew=true" not in get_final_plan(df.join(counts_df, "key"))
        assert "skew=true" in get_final_plan(splittable_join(df, counts_df, ["key"]))


def test_overlap_join_matches_naive_join_on_long_empty_and_reversed_ranges(spark):
    rng = random.Random(1)

    def make_ranges(side):
        starts = [
            date(1970, 1, 1) + timedelta(rng.randint(-60, 60)) for _ in range(150)
        ]
        rows = [
            (n % 2, n, start, start + timedelta(rng.choice([1, 2, 16, 90, 0, -1, -20])))
            for n, start in enumerate(starts)
        ]
        return spark.createDataFrame(
            rows, f"key int, {side} int, {side}_from date, {side}_to date"
        )

    left_df = make_ranges("a")
    right_df = make_ranges("b")
    expected_df = left_df.join(right_df, "key").filter(
        "a_from < b_to AND b_from < a_to"
    )
    joined_df = overlap_join(
        left_df, right_df, "key", ("a_from", "a_to"), ("b_from", "b_to")
    )
    assert collect_sorted(joined_df) == collect_sorted(expected_df)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted(components_df) == [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in [*range(1001, 1200), 1500]),
    ]


def test_sweep_receives_complete_groups_across_arrow_batches(spark, lopsided):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = sweep_groups(
            lopsided, ["key"], ["id"], lambda g: range(len(g), 0, -1), "to_go"
        )
        reverse_row_number = row_number().over(
            Window.partitionBy("key").orderBy(desc("id"))
        )
        assert collect_sorted(result_df) == collect_sorted(
            lopsided.select("*", reverse_row_number)
        )


def test_split_earliest_splits_only_large_groups_near_target_size(lopsided):
    current, deferred = (
        df.collect() for df in split_earliest(lopsided, ["key"], ["id"], 400)
    )
    earliest_ids = [row.id for row in current if row.key == 50]
    assert len(current) + len(deferred) == 2000
    assert {row.key for row in deferred} == {50}
    assert 280 < len(earliest_ids) < 520
    assert max(earliest_ids) < min(row.id for row in deferred)
    assert split_earliest(lopsided, ["key"], ["id"], 5000)[1] is None


def test_ratio_rounds_once_and_half_away_from_zero(spark):
    just_below_tie = (5 * 10**22 - 1, 10**25)
    pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (1, 3),
        (-1, 300),
        (0, 5),
        just_below_tie,
    ]
    operands = [tuple(map(Decimal, pair)) for pair in [*pairs, (1, 0)]]
    df = spark.createDataFrame(operands, "n decimal(28,0), d decimal(28,0)")
    with localcontext() as context:
        context.prec = 60
        expected = [
            (Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in pairs
        ]
    assert [row[0] for row in df.select(ratio("n", "d")).collect()] == [*expected, None]
