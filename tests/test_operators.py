"""Tests for operators against brute-force results. Low size limits exercise the paths for large and skewed data."""

from collections import Counter
from itertools import combinations, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit
from pyspark.sql.types import StructType
from feedmill.operators.components import connected_components
from feedmill.operators.cooccurrence import find_frequent_pairs
from feedmill.operators.dedup import keep_first, keep_last
from feedmill.operators.joins import lookup_join
from feedmill.operators.merge import compute_upsert_changes
from feedmill.operators.pagerank import pagerank
from feedmill.operators.proximity import with_cluster
from feedmill.operators.ranking import number_rows, rank_by_count
from feedmill.operators.reshape import conform_to_schema, repeat_rows, union_by_name
from feedmill.operators.sampling import stratified_sample
from feedmill.operators.sequences import collapse_streaks, with_blocks, with_lag_columns
from feedmill.operators.similarity import edit_distance_join
from feedmill.operators.sketches import weighted_quantiles
from feedmill.session import override_settings
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_sorted, make_df

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_and_last_preserve_whole_rows_and_group_null_keys(spark, partitions):
    df = make_df(
        spark,
        "k int, n int, v string",
        [(1, 2, "b"), (1, 1, None), (None, 4, "d"), (None, 3, "c")],
    )
    assert_rows_equal(
        keep_first(df.repartition(partitions), ["k"], ["n"]),
        [(1, 1, None), (None, 3, "c")],
    )
    assert_rows_equal(
        keep_last(df.repartition(partitions), ["k"], ["n"]),
        [(1, 2, "b"), (None, 4, "d")],
    )


def test_lookup_join_suffixes_duplicate_columns_and_matches_nulls_only_when_enabled(
    spark,
):
    df = make_df(spark, "id int, title string", [(1, "a"), (2, None), (3, "A")])
    lookup_df = make_df(
        spark,
        "id int, name string, price int",
        [(7, "a", 70), (8, "a", 80), (9, None, 90)],
    )
    joined_df = lookup_join(df, lookup_df, {"title": "name"}, suffix="_good")
    assert joined_df.columns == ["id", "title", "id_good", "price"]
    assert_rows_equal(joined_df, [(1, "a", 7, 70), (1, "a", 8, 80)])
    assert_rows_equal(
        lookup_join(df, lookup_df, {"title": "name"}, "left_anti"),
        [(2, None), (3, "A")],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, {"title": "name"}, "left_anti", nulls_match=True),
        [(3, "A")],
    )
    with pytest.raises(TypeError):
        lookup_join(df, spark.range(3), ["id"])


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, 7, id * 37 % 101) AS k")
    with override_settings(spark, NO_COALESCE_SETTINGS):
        numbered = collect_sorted(number_rows(df, [desc("k"), "id"], "n"))
    assert [n for n, _, _ in numbered] == list(range(1, 3001))
    assert numbered == sorted(numbered, key=lambda row: (-row[2], row[1]))


def test_ties_share_a_rank(spark):
    ranked_df = rank_by_count(make_df(spark, "n int", [(5,), (9,), (5,), (1,)]), "n")
    assert_rows_equal(ranked_df, [(9, 1), (5, 2), (5, 2), (1, 4)])


def test_reshape_operators(spark):
    counts_df = make_df(spark, "n int", [(None,), (-1,), (0,), (2,), (20_001,)])
    assert_rows_equal(
        repeat_rows(counts_df, "n", "i"),
        [(n, i + 1) for n in (2, 20_001) for i in range(n)],
    )
    union_df = union_by_name(
        make_df(spark, "a int", [(1,), (1,)]),
        make_df(spark, "b string, a int", [("7", 2)]),
    )
    assert_rows_equal(
        conform_to_schema(union_df, StructType.fromDDL("b int, a string")),
        [(None, "1"), (None, "1"), (7, "2")],
    )


def test_upsert_updates_only_specified_columns(spark):
    schema = "k int, status boolean, price int"
    target_df = make_df(
        spark, schema, [(1, False, 10), (2, True, None), (3, None, 30), (4, True, 40)]
    )
    batch_df = make_df(
        spark, schema, [(1, True, 99), (2, None, 99), (3, None, 99), (5, None, 99)]
    )
    expected = [
        (1, True, 10, "update", False),
        (2, None, None, "update", True),
        (5, None, 99, "insert", None),
    ]
    assert_rows_equal(
        compute_upsert_changes(target_df, batch_df, "k", ["status"]), expected
    )
    assert_rows_equal(
        compute_upsert_changes(target_df, batch_df, "k", []), [(5, None, 99, "insert")]
    )
    for invalid_column in ("k", "unknown"):
        with pytest.raises(ValueError, match=invalid_column):
            compute_upsert_changes(target_df, batch_df, "k", [invalid_column])


def generate_skewed_histories(seed):
    """Return sorted `(key, position, value, time)` rows, about half of which share one hot key."""
    rng = Random(seed)
    positions = rng.sample(range(-200, 400), 400)
    keys = ["hot"] * 9 + list("abcdefghi")
    return sorted(
        (rng.choice(keys), n, rng.choice([1, 1, 1, 2, None]), rng.randrange(50))
        for n in positions
    )


@pytest.mark.parametrize("block_rows", [25, 1000])
def test_with_lag_columns(spark, block_rows):
    rows = generate_skewed_histories(1)
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        values = [None, None, *(row[2] for row in group_rows)]
        expected += [
            (*row, values[n + 1], values[n]) for n, row in enumerate(group_rows)
        ]
    df = make_df(spark, "k string, n int, v int, t int", rows)
    with override_settings(spark, NO_COALESCE_SETTINGS):
        assert_rows_equal(
            with_lag_columns(df, "k", ["n"], ["v"], depth=2, block_rows=block_rows),
            expected,
        )


@pytest.mark.parametrize("block_rows", [1, 4, 40, 10_000])
def test_collapse_streaks(spark, block_rows):
    rows = generate_skewed_histories(2)
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        starts = [run[0][3] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][2], len(run), starts[n], starts[n + 1])
            for n, run in enumerate(runs)
        ]
    assert_rows_equal(
        collapse_streaks(
            make_df(spark, "k string, n int, v int, t int", rows),
            "k",
            "n",
            "v",
            "t",
            block_rows,
        ),
        expected,
    )


@pytest.mark.parametrize("gap", [1, 100_000])
def test_splits_hot_key_into_equal_blocks_regardless_of_position_gaps(spark, gap):
    df = spark.range(0, 1000 * gap, gap).withColumn("k", lit("hot"))
    blocks_df = (
        with_blocks(df, "k", "id", 100).groupBy("block").agg(F.min("id"), count("*"))
    )
    assert_rows_equal(blocks_df, [(n, 100 * n * gap, 100) for n in range(10)])


def test_weighted_quantiles_with_wide_weight_range(spark):
    df = spark.range(1, 20_001).selectExpr("0 AS g", "id", "id * id AS w")
    _, total_weight, p50, p99 = weighted_quantiles(
        df, ["g"], "id", "w", {"half": 0.5, "most": 0.99}
    ).first()
    assert total_weight == sum(n * n for n in range(20_001))
    assert [(p50 / 20_000) ** 3, (p99 / 20_000) ** 3] == pytest.approx(
        [0.5, 0.99], abs=0.002
    )


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    stratum_expr = (
        "CASE WHEN id < 1 THEN 1 WHEN id < 101 THEN 2 WHEN id < 202 THEN 3 END AS s"
    )
    df = spark.range(200_202).selectExpr("id", stratum_expr)
    sample = collect_sorted(stratified_sample(df, ["s"], "id", 100, seed=1))
    assert Counter(s for _, s in set(sample)) == {1: 1, 2: 1, 3: 2, None: 2000}
    assert sample == collect_sorted(
        stratified_sample(df.repartition(7), ["s"], "id", 100, seed=1)
    )
    assert (
        len(
            set(sample)
            & set(collect_sorted(stratified_sample(df, ["s"], "id", 100, seed=2)))
        )
        < 60
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2**63 - 1, -(2**63)),
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(100)] * 2
    actual = collect_sorted(
        connected_components(
            make_df(spark, "a bigint, b bigint", [*edges, (5000, 5000)])
        )
    )
    assert brute_force.partition(actual) == brute_force.components(edges)
    assert len(actual) == len(dict(actual))


@pytest.mark.parametrize("reach", [2, 5, 100])
def test_clusters_match_brute_force(spark, reach):
    rng = Random(reach)
    points = [
        (rng.randint(-9 * reach, 9 * reach), rng.randint(-9 * reach, 9 * reach))
        for _ in range(300)
    ]
    int_max = 2**31 - 1
    points += [
        (int_max, int_max),
        (int_max - reach, int_max),
        (int_max, int_max - reach - 1),
        (-int_max - 1, int_max),
        *[points[0]] * 50,
    ]
    rows = [(n, x, y) for n, (x, y) in enumerate(points)]
    groups = brute_force.group_linked_rows(
        rows, lambda p, q: (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= reach**2
    )
    result_df = with_cluster(
        make_df(spark, "n int, x int, y int", rows), "x", "y", reach
    )
    assert brute_force.partition(collect_sorted(result_df, "n", "component")) == {
        frozenset(p[0] for p in g) for g in groups
    }


def test_pagerank_with_rank_sink_dangling_and_isolated_nodes(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "a"): 1,
        ("b", "end"): 5,
        ("c", "d"): 1,
        ("d", "c"): 1,
    }
    edges = [(*pair, weight) for pair, weight in weights.items()] + [
        (None, "lone", 1),
        (None, "a", 9),
    ]
    scores = dict(
        collect_sorted(
            pagerank(make_df(spark, "source string, target string, weight int", edges))
        )
    )
    assert scores == pytest.approx(
        brute_force.exact_pagerank([*"abcd", "end", "lone"], weights), rel=0.001
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_large_graph_code_path(spark):
    rng = Random(6)
    nodes = [f"n{number}" for number in range(60)]
    weights = {
        (source, target): 1
        for source in nodes
        for target in ["n0", *rng.sample(nodes, 5)]
    }
    edges_df = make_df(
        spark,
        "source string, target string, weight int",
        [(*pair, 1) for pair in weights],
    )
    expected = brute_force.exact_pagerank(nodes, weights)
    assert dict(collect_sorted(pagerank(edges_df, task_nodes=0))) == pytest.approx(
        expected, rel=0.001
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_names"), [(2, 10_000), (2, 3), (1, 3)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, bucket_names):
    rng = Random(4)
    alphabet = "aя😀"
    names = {"".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(80)}
    names |= {"", *(f"a numbered series {n}" for n in range(95, 135))}

    def apply_random_edit(text):
        index = rng.randint(0, len(text))
        return (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )

    texts = {
        "",
        *(apply_random_edit(apply_random_edit(name)) for name in sorted(names) * 2),
    }
    distances = (
        (text, name, brute_force.edit_distance(text, name))
        for text, name in product(texts, names)
    )
    result_df = edit_distance_join(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "name string", zip(names)),
        max_distance,
        bucket_names,
    )
    assert_rows_equal(result_df, [row for row in distances if row[2] <= max_distance])


@pytest.mark.parametrize("tile_items", [1, 6, 1000])
def test_frequent_pairs_with_oversized_baskets(spark, tile_items):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [58, 20, 20, 9, *rng.choices([1, 2, 3, 5], k=60)]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, n * len(baskets) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = make_df(
        spark,
        "row_id int, basket int, item int",
        [(n, *row) for n, row in enumerate(rows + rows[:70])],
    )
    assert_rows_equal(find_frequent_pairs(df, tile_items), expected)
