"""Model queries over a directory of input tables. Each trains a model, saves it and returns the results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.keywords import extract_keyword_lists
from wordtide.plans.models import clusters, popularity, topics, word_vectors
from wordtide.plans.models.community import CommunityClassifier
from wordtide.plans.models.holdout import with_holdout
from wordtide.sources.history import ParquetTable
from wordtide.sources.tables import Tables
from wordtide.storage import materialize, scratch_folder, stored, write_json

log = logging.getLogger(__name__)


def community_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual community and the one predicted from keywords for each post from the last two days."""
    tables = Tables(spark, data_dir)
    folder = scratch_folder(spark, "community-model")
    post_keywords = extract_keyword_lists(
        tables.posts(), tables.stop_words(), "community"
    )
    posts = stored(with_holdout(post_keywords, tables.read("submissions")))
    classifier = CommunityClassifier(spark, f"{folder}/model")
    classifier.fit(posts.filter(~F.col("held_out")))
    predictions = materialize(
        classifier.predict(posts.filter("held_out")).select(
            "post_id", "community", "predicted"
        )
    )
    accuracy = classifier.accuracy(predictions)
    _report_metrics(
        spark, folder, accuracy=accuracy.model, baseline_accuracy=accuracy.baseline
    )
    return predictions


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and predicted probability of scoring at least 10 for each post from the last two days."""
    submissions = Tables(spark, data_dir).read("submissions")
    folder = scratch_folder(spark, "popularity-model")
    posts = materialize(
        with_holdout(popularity.build_labelled_posts(submissions), submissions)
    )
    model = popularity.PopularityModel(f"{folder}/model")
    model.fit(posts.filter(~F.col("held_out")))
    predictions = model.predict(posts.filter("held_out")).select(
        "post_id", "popular", "probability"
    )
    _report_metrics(
        spark, folder, area_under_roc=popularity.area_under_roc(predictions)
    )
    return predictions


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 topics on all posts and return the 10 most probable keywords per topic."""
    return topics.learn_topics(
        _load_keyword_lists(spark, data_dir), scratch_folder(spark, "topics")
    )


def post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all posts into at most 20 clusters by keyword similarity."""
    return clusters.cluster_posts(
        _load_keyword_lists(spark, data_dir),
        f"{scratch_folder(spark, 'clusters')}/model",
    )


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 words with the most similar contexts for each of the 100 most frequent keywords."""
    return _find_related_words(_load_keyword_lists(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3 words with the most similar contexts for each of the top 200 keywords in ``variant_posts``."""
    tables = Tables(spark, data_dir)
    posts = materialize(
        extract_keyword_lists(
            tables.read("variant_posts", spread=True), tables.stop_words()
        )
    )
    return _find_related_words(posts, keywords=200, k=3)


def _find_related_words(posts: DataFrame, **limits: int) -> DataFrame:
    vectors = word_vectors.learn_vectors(posts)
    vector_table = ParquetTable(
        posts.sparkSession, scratch_folder(posts.sparkSession, "word-vectors")
    )
    vector_table.append(vectors)
    return word_vectors.find_related_words(vector_table.read(vectors.schema), **limits)


def _load_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return stored(extract_keyword_lists(tables.posts(), tables.stop_words()))


def _report_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    write_json(spark, f"{folder}/held_out_metrics.json", metrics)
    log.info("Held-out metrics of the model in %s: %s", folder, metrics)
