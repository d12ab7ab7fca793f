"""Compare generic operators with brute-force results on skewed inputs where one key has a third of the rows."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_query_plan, rows
from wordtide.operators import graph
from wordtide.operators.itemsets import FrequentItemsets
from wordtide.operators.joins import Lookup
from wordtide.operators.ordered import (
    BLOCK,
    OrderedGroups,
    as_of_join,
    max_of,
    order_statistics,
    sum_of,
)
from wordtide.operators.ranking import rank_all, top_per_group
from wordtide.operators.similarity import CosineSearch
from wordtide.streaming.crossposts import find_source_posts

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def random() -> Random:
    return Random(7)


def skewed_key(rng: Random) -> int:
    return 5 if rng.random() < 1 / 3 else rng.randrange(12)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, random, how):
    facts_df = create_df(
        spark,
        "k int, v int",
        [(skewed_key(random), n % 4) for n in range(200)] + [(None, 1)],
    )
    lookup_df = create_df(
        spark, "k int, name string", [(k, str(k)) for k in (1, 5, 5, 20)]
    )
    joined_df = Lookup(lookup_df).join(facts_df, ["k"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "k", how))


def test_global_ranking_avoids_single_partition(spark, random):
    values = random.sample(range(10_000), 500)
    ranked_df = rank_all(
        create_df(spark, "v int", [(v,) for v in values]), [F.desc("v")]
    )
    assert rows(ranked_df, "rank", "v") == list(
        enumerate(sorted(values, reverse=True), start=1)
    )
    assert "SinglePartition" not in get_query_plan(ranked_df)


@pytest.mark.parametrize("k", [2, 7])
def test_top_k_per_group(spark, random, k):
    records = [(skewed_key(random), v) for v in range(300)]
    expected = [
        (key, v)
        for key in range(12)
        for v in [v for group, v in records if group == key][:k]
    ]
    assert (
        rows(
            top_per_group(create_df(spark, "k int, v int", records), ["k"], ["v"], k),
            "k",
            "v",
        )
        == expected
    )


def test_running_aggregates_span_blocks_of_skewed_group(spark, random):
    records = [
        (skewed_key(random) // 6, t, random.choice([None, random.randrange(1000)]))
        for t in range(300)
    ]
    groups = OrderedGroups.cut(
        create_df(spark, "k int, t int, v int", records), ["k"], ["t"]
    )
    assert groups.blocks.filter("k = 0").select(BLOCK).distinct().count() > 1

    def get_preceding_values(key: int, time: int) -> list[int]:
        return [v for k, t, v in records if k == key and t < time and v is not None]

    result_df = groups.with_preceding(
        total=sum_of(F.col("v")), peak=max_of(F.col("v"))
    ).rows
    expected = [
        (
            t,
            sum(get_preceding_values(k, t)),
            max(get_preceding_values(k, t), default=None),
        )
        for k, t, _ in records
    ]
    assert rows(result_df, "t", "total", "peak") == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, random, forward):
    right_rows = [(skewed_key(random), random.randrange(20), n) for n in range(80)]
    left_rows = [(n, skewed_key(random), random.randrange(20)) for n in range(150)]

    def find_nearest_match(key: int, time: int) -> tuple | None:
        candidates = [
            (t, n)
            for k, t, n in right_rows
            if k == key and (t >= time if forward else t <= time)
        ]
        return (min if forward else max)(candidates, default=None)

    left_df = create_df(spark, "id int, k int, t int", left_rows)
    right_df = create_df(spark, "k int, t int, n int", right_rows)
    joined_df = as_of_join(left_df, right_df, ["k"], F.col("t"), "t", forward)
    assert rows(joined_df, "id", "match") == [
        (n, find_nearest_match(k, t)) for n, k, t in left_rows
    ]


def test_order_statistics(spark, random):
    records = [(skewed_key(random), random.randrange(40)) for _ in range(400)]
    histogram_df = create_df(spark, "k int, v int", records).groupBy("k", "v").count()
    result_df = order_statistics(
        histogram_df,
        ["k"],
        "v",
        {"third": lambda n: F.ceil(n / 3), "last": lambda n: n},
    )
    groups = {key: sorted(v for k, v in records if k == key) for key in range(12)}
    assert rows(result_df) == [
        (k, group[math.ceil(len(group) / 3) - 1], group[-1])
        for k, group in groups.items()
    ]


def test_frequent_itemsets(spark, random):
    posts = [
        sorted(random.sample("abcdefghijklm", random.randrange(8))) for _ in range(40)
    ] + [list("axyz")] * 20
    post_words_df = create_df(
        spark,
        "post_id int, word string",
        [(n, w) for n, post in enumerate(posts) for w in post],
    )
    itemsets = FrequentItemsets(post_words_df, min_posts=3)
    pairs = Lookup(itemsets.pairs())
    for size, itemsets_df in enumerate(
        [itemsets.words.table, pairs.table, itemsets.triples(pairs)], start=1
    ):
        counts = Counter(words for post in posts for words in combinations(post, size))
        assert rows(itemsets_df) == sorted(
            (*words, count) for words, count in counts.items() if count >= 3
        )


def test_connected_components_of_long_path_star_and_single_edge(spark, random):
    path = random.sample(range(100), 100)
    edges = [*pairwise(path), *((250, leaf) for leaf in range(200, 250)), (301, 300)]
    result_df = graph.connected_components(
        create_df(spark, "a int, b int, weight int", [(a, b, 1) for a, b in edges])
    )
    components = [range(100), range(200, 251), range(300, 302)]
    assert rows(result_df) == [
        (node, component[0], len(component))
        for component in components
        for node in component
    ]


def test_nearest_roots_with_tie_isolated_root_and_unreachable_component(spark):
    edges_df = create_df(
        spark,
        "a int, b int, weight int",
        [(a, b, 1) for a, b in [*pairwise(range(7)), (20, 21)]],
    )
    result_df = graph.find_nearest_roots(
        edges_df, create_df(spark, "node int", [(0,), (6,), (9,)])
    )
    assert rows(result_df) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 6, 2),
        (5, 6, 1),
        (6, 6, 0),
        (9, 9, 0),
    ]


def test_page_rank_with_hub_node(spark, random):
    edges = [
        (a, b, random.randint(1, 5))
        for a, b in combinations(range(25), 2)
        if a == 0 or random.random() < 0.1
    ]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    ranks = dict.fromkeys(weights, 1.0)
    for _ in range(5):
        contributions = {
            node: ranks[node] / sum(weights[node].values()) for node in weights
        }
        ranks = {
            node: 0.15
            + 0.85
            * sum(
                contributions[neighbour] * w for neighbour, w in weights[node].items()
            )
            for node in weights
        }
    result_df = graph.page_rank(
        create_df(spark, "a int, b int, weight int", edges), iterations=5
    )
    assert dict(rows(result_df, "node", "centrality")) == pytest.approx(ranks)


@pytest.mark.parametrize("probes", [1, 64])
def test_cosine_neighbours_are_exact_even_with_loose_lower_bounds(
    spark, random, probes
):
    vectors = {
        f"v{n:02}": Counter(int(random.paretovariate(0.5)) % 60 for _ in range(15))
        for n in range(30)
    }
    vectors |= {"twin": vectors["v00"], "twin2": vectors["v00"], "alone": Counter([99])}

    def cosine_similarity(a: Counter, b: Counter) -> float:
        return (
            sum(a[f] * b[f] for f in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    expected = []
    for item, vector in sorted(vectors.items()):
        candidates = sorted(
            (-round(cosine_similarity(vector, vectors[name]), 9), name)
            for name in vectors
            if name != item
        )
        top_neighbours = enumerate(candidates[:3], start=1)
        expected += [
            (item, rank, name, pytest.approx(-score))
            for rank, (score, name) in top_neighbours
            if score
        ]
    entries = [
        (item, feature, value)
        for item, vector in vectors.items()
        for feature, value in vector.items()
    ]
    result_df = CosineSearch(
        create_df(spark, "item string, feature int, value int", entries), 3, probes
    ).nearest()
    assert rows(result_df, "item", "rank", "neighbour", "similarity") == expected


def test_cosine_search_prunes_candidates_when_all_items_share_features(spark, random):
    entries = [
        (item, feature, random.randint(4, 9))
        for item in range(3000)
        for feature in [
            -1,
            -2,
            -3,
            *(20 * (item // 10) + offset for offset in random.sample(range(20), 14)),
        ]
    ]
    search = CosineSearch(
        create_df(spark, "item int, feature int, value int", entries), 5
    )
    assert 5 * 3000 <= search.candidates().count() < 3000**2 / 100


def test_find_source_posts_skips_long_runs_of_same_post_or_community(spark, random):
    records = {
        (
            f"title {title}",
            float(random.randrange(40)),
            10 * title + random.choice([0, 0, 0, 0, 1, 2]),
            community,
        )
        for title in range(60)
        for community in random.choices("aaaabc", k=random.randrange(25))
    }
    matches = defaultdict(list)
    for title, created, post_id, community in records:
        for other_title, other_created, other_post_id, other_community in records:
            delay = created - other_created
            if (
                title == other_title
                and post_id != other_post_id
                and community != other_community
                and 0 < delay <= 15
            ):
                matches[post_id].append((-delay, other_post_id))
    schema = "title_key string, created_utc double, post_id bigint, community string"
    result_df = find_source_posts(create_df(spark, schema, sorted(records)), reach=15)
    assert rows(result_df) == sorted(
        (post_id, min(candidates)[1], -min(candidates)[0])
        for post_id, candidates in matches.items()
    )
