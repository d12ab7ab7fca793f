"""Co-occurrence analysis of title keywords. Each keyword is counted once per title."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators import graph
from wordtide.operators.itemsets import FrequentItemsets
from wordtide.operators.joins import Lookup
from wordtide.operators.keywords import StopWords, distinct_words
from wordtide.operators.ranking import by_count
from wordtide.storage import materialize

# Minimum number of titles two keywords must co-occur in to form an edge in the graph.
MIN_LINK_POSTS = 2


class TitleKeywords:
    """Keywords from each post's title, materialized once for reuse across analyses."""

    def __init__(self, posts: DataFrame, stop_words: StopWords):
        tokenized = posts.select("post_id", distinct_words("title").alias("keywords"))
        self.titles = materialize(
            stop_words.drop_elements(tokenized, "keywords", "post_id")
        )
        self.mentions = self.titles.select(
            "post_id", F.explode("keywords").alias("word")
        )

    def pairs(self, min_posts: int = 3) -> DataFrame:
        """Return keyword pairs with their ``lift``: observed co-occurrence over that expected under independence."""
        marginal_product = F.col("posts_a").cast("double") * F.col("posts_b")
        lift = F.col("posts") * float(self.titles.count()) / marginal_product
        return (
            FrequentItemsets(self.mentions, min_posts)
            .pairs_with_margins()
            .withColumn("lift", lift)
        )

    def frequent_sets(self, inverse_min_support: int = 5000) -> DataFrame:
        """Return frequent itemsets of up to three keywords.

        An itemset must occur in at least two posts and have a support of at least ``1 / inverse_min_support``.
        """
        total_posts = self.titles.count()
        miner = FrequentItemsets(
            self.mentions, max(2, ceil(total_posts / inverse_min_support))
        )
        pairs = Lookup(miner.pairs())

        def format_itemsets(itemsets: DataFrame) -> DataFrame:
            word_columns = itemsets.drop("posts").columns
            return itemsets.select(
                F.concat_ws(" ", *word_columns).alias("words"),
                F.lit(len(word_columns)).alias("set_size"),
                "posts",
                (F.col("posts") / total_posts).alias("support"),
            )

        return reduce(
            DataFrame.union,
            map(
                format_itemsets, [miner.words.table, pairs.table, miner.triples(pairs)]
            ),
        )

    def centrality(self, iterations: int = 20) -> DataFrame:
        """Compute weighted PageRank per linked keyword, favouring words that co-occur with many central words."""
        edges = FrequentItemsets(self.mentions, MIN_LINK_POSTS).pairs()
        return graph.page_rank(edges, iterations).withColumnRenamed("node", "word")

    def clusters(self, min_jaccard: float = 0.1) -> DataFrame:
        """Group keywords into connected components, using edges with Jaccard similarity of at least ``min_jaccard``."""
        miner = FrequentItemsets(self.mentions, MIN_LINK_POSTS)
        components = graph.connected_components(miner.close_pairs(min_jaccard))
        return miner.words.join(
            components.toDF("word", "cluster", "cluster_size"), ["word"]
        )

    def neighbourhoods(self, num_roots: int = 3) -> DataFrame:
        """Assign each reachable keyword to the nearest of the ``num_roots`` most frequent keywords."""
        roots = (
            self.mentions.groupBy("word")
            .count()
            .orderBy(*by_count())
            .limit(num_roots)
            .select("word")
        )
        edges = FrequentItemsets(self.mentions, MIN_LINK_POSTS).pairs()
        return graph.find_nearest_roots(edges, roots).withColumnRenamed("node", "word")
