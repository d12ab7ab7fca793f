"""Tests that evaluate models on held-out posts and on data with known patterns."""

import json
import logging
from itertools import combinations, product
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparison import run_sql
from tests.helpers import timestamp_at, create_df, rows
from wordtide.operators.keywords import extract_keyword_lists
from wordtide.plans.models import clusters, queries, sql, topics, word_vectors
from wordtide.plans.models.community import CommunityClassifier
from wordtide.plans.models.popularity import PopularityModel
from wordtide.sources.tables import Tables
from wordtide.storage import materialize

KEYWORDS_SCHEMA = "post_id bigint, keywords array<string>"


def load_labelled_posts(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(sql.LABELLED_POSTS, data_dir)
        .to_pandas()
        .set_index("post_id")
        .sort_index()
    )


def by_post(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("post_id").sort_index()


@pytest.fixture
def reported(caplog):
    """Return a function that reads the held-out metrics of the most recently trained model."""
    caplog.set_level(logging.INFO, queries.log.name)

    def read_metrics() -> dict:
        folder, _ = [
            record for record in caplog.records if record.name == queries.log.name
        ][-1].args
        return json.loads(
            Path(folder.removeprefix("file:"), "held_out_metrics.json").read_text()
        )

    return read_metrics


def test_community_classifier_outperforms_majority_baseline(
    spark, sample_dir, reported
):
    posts = load_labelled_posts(sample_dir)
    predictions = by_post(queries.community_classifier(spark, sample_dir))
    assert predictions.community.equals(posts[posts.held_out].community)
    majority_class = posts[~posts.held_out].community.mode()[0]
    accuracy = (predictions.predicted == predictions.community).mean()
    baseline = (predictions.community == majority_class).mean()
    assert accuracy >= baseline + 0.25
    assert reported() == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_classifier_outperforms_baseline_with_imbalanced_classes(
    spark, large_sample_dir, tmp_path
):
    reader = Tables(spark, large_sample_dir)
    class_shares = load_labelled_posts(large_sample_dir).community.value_counts(
        normalize=True
    )
    imbalanced_df = reader.posts().replace(
        list(class_shares.index[: (class_shares.cumsum() < 1 / 3).sum() + 1]),
        "big",
        "community",
    )
    posts_df = materialize(
        extract_keyword_lists(imbalanced_df, reader.stop_words(), "community")
    )
    classifier = CommunityClassifier(spark, str(tmp_path))
    classifier.fit(posts_df.where("pmod(hash(post_id), 5) > 0"))
    accuracy = classifier.accuracy(
        classifier.predict(posts_df.where("pmod(hash(post_id), 5) = 0"))
    )
    assert accuracy.baseline > 0.3 and accuracy.model >= accuracy.baseline + 0.15


def test_classifier_does_not_overfit_to_single_post_community(spark, tmp_path):
    train_rows = [(n, ["w" if n < 50 else "other"], "large") for n in range(1000)] + [
        (-1, ["w"], "tiny")
    ]
    classifier = CommunityClassifier(spark, str(tmp_path))
    classifier.fit(create_df(spark, f"{KEYWORDS_SCHEMA}, community string", train_rows))
    assert rows(
        classifier.predict(create_df(spark, KEYWORDS_SCHEMA, [(1, ["w"])])), "predicted"
    ) == [("large",)]


def test_popularity_model_meets_auc_threshold_on_held_out_posts(
    spark, large_sample_dir, reported
):
    posts = load_labelled_posts(large_sample_dir)
    predictions = by_post(queries.popularity_model(spark, large_sample_dir))
    assert (
        predictions.popular.to_dict()
        == posts[posts.held_out].popular.dropna().to_dict()
    )
    assert predictions.probability.between(0, 1).all()
    positive_scores = predictions.probability[predictions.popular].to_numpy()
    negative_scores = predictions.probability[~predictions.popular].to_numpy()
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc >= 0.7
    assert reported() == pytest.approx({"area_under_roc": auc}, abs=0.01)


def test_held_out_labels_do_not_leak_into_models(spark, awkward_dir, tmp_path):
    posts = load_labelled_posts(awkward_dir)
    tables = generate_edge_case_tables()
    held_out_ids = set(posts.index[posts.held_out])

    def rewrite_held_out_column(column: str, transform) -> str:
        submissions = [
            (
                row | {column: transform(row[column])}
                if row["post_id"] in held_out_ids
                else row
            )
            for row in tables["submissions"]
        ]
        return write_tables(tmp_path / column, **tables | {"submissions": submissions})

    predictions = rows(
        queries.community_classifier(spark, awkward_dir), "post_id", "predicted"
    )
    relabelled_dir = rewrite_held_out_column("community", lambda name: "elsewhere")
    assert len(predictions) == len(held_out_ids) > 0
    assert (
        rows(
            queries.community_classifier(spark, relabelled_dir), "post_id", "predicted"
        )
        == predictions
    )

    probabilities = dict(
        rows(queries.popularity_model(spark, awkward_dir), "post_id", "probability")
    )
    rescored_dir = rewrite_held_out_column(
        "score", lambda score: None if score is None else 19 - score
    )
    assert dict(
        rows(queries.popularity_model(spark, rescored_dir), "post_id", "probability")
    ) == pytest.approx(probabilities)


def test_classifier_falls_back_to_majority_class_or_null(spark, tmp_path):
    schema = f"{KEYWORDS_SCHEMA}, community string"
    labelled_df = create_df(
        spark, schema, [(1, ["x"], "big"), (2, ["y"], "big"), (3, ["z"], "small")]
    )
    test_df = create_df(spark, KEYWORDS_SCHEMA, [(4, ["z"]), (5, []), (6, ["unseen"])])
    for name, train_df, expected in [
        ("some", labelled_df, ["small", "big", "big"]),
        ("none", labelled_df.limit(0), [None] * 3),
    ]:
        CommunityClassifier(spark, str(tmp_path / name)).fit(train_df)
        predictions_df = CommunityClassifier(spark, str(tmp_path / name)).predict(
            test_df
        )
        assert [
            predicted for _, predicted in rows(predictions_df, "post_id", "predicted")
        ] == expected


def test_popularity_model_returns_valid_probabilities_without_positive_examples(
    spark, tmp_path
):
    posts_df = create_df(
        spark, "traits array<string>, popular boolean", [(["a"], False), ([], False)]
    )
    model = PopularityModel(str(tmp_path / "model"))
    model.fit(posts_df, width=16)
    assert all(
        0 < probability < 0.5
        for (probability,) in rows(model.predict(posts_df), "probability")
    )


def test_topics_cover_vocabulary_and_are_diverse_and_coherent(
    spark, large_sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    topic_words = (
        queries.post_topics(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["topic", "rank"])
    )
    counts = run_sql(sql.POST_KEYWORD_COUNTS, large_sample_dir).to_pandas()
    post_ids_by_word = (
        counts[counts.word.isin(topic_words.word)].groupby("word").post_id.agg(set)
    )
    num_posts = len(load_labelled_posts(large_sample_dir))

    def compute_lift(words: pd.Series) -> float:
        pairs = list(combinations(post_ids_by_word[words], 2))
        return sum(len(a & b) for a, b in pairs) / sum(
            len(a) * len(b) / num_posts for a, b in pairs
        )

    by_topic = topic_words.groupby("topic")
    assert by_topic.word.nunique().to_dict() == dict.fromkeys(range(20), 10)
    assert by_topic.probability.is_monotonic_decreasing.all()
    assert topic_words.probability.min() > 0
    assert by_topic.probability.sum().max() <= 1
    assert topic_words.word.nunique() >= 100
    assert (by_topic.word.agg(compute_lift) >= 4).sum() >= 10
    model = pd.read_parquet(tmp_path / "model")
    assert set(model.word) == set(counts.word)
    assert np.stack(model.probabilities).sum(axis=0) == pytest.approx(1)


def test_every_post_gets_topic_proportions_with_tiny_vocabulary(spark, tmp_path):
    posts_df = create_df(
        spark, KEYWORDS_SCHEMA, [(1, ["a", "b"]), (2, ["a", "b", "b"]), (3, [])]
    )
    topics_df = topics.learn_topics(posts_df, str(tmp_path), topics=2)
    assert rows(topics_df, "topic", "word") == [(0, "a"), (0, "b"), (1, "a"), (1, "b")]
    topic_proportions = rows(spark.read.parquet(str(tmp_path / "shares")))
    assert [
        (post_id, round(sum(values), 6)) for post_id, values in topic_proportions
    ] == [(1, 1), (2, 1), (3, 0)]


def assert_good_clusters(vectors: pd.DataFrame, labels: pd.Series) -> None:
    centroids = vectors.groupby(labels).mean()
    sq_distances = (
        1
        - 2 * vectors.to_numpy() @ centroids.to_numpy().T
        + (centroids.to_numpy() ** 2).sum(axis=1)
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(vectors)), centroids.index.get_indexer(labels[vectors.index])
    ]
    assert set(centroids.index) <= set(range(20))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.9
    assert (
        assigned_sq_distances.sum()
        <= 0.96 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_posts_are_close_to_their_cluster_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = by_post(queries.post_clusters(spark, data_dir))
    counts = run_sql(sql.POST_KEYWORD_COUNTS, data_dir).to_pandas()
    counts = counts[counts.groupby("word").word.transform("size") >= 5]
    term_matrix = counts.pivot(
        index="post_id", columns="word", values="occurrences"
    ).fillna(0)
    assert assignments.index.equals(load_labelled_posts(data_dir).index)
    assert (
        assignments.terms[assignments.cluster.notna()].to_dict()
        == (term_matrix > 0).sum(axis=1).to_dict()
    )
    assert (assignments.terms[assignments.cluster.isna()] == 0).all()

    assert_good_clusters(
        term_matrix.div(np.linalg.norm(term_matrix, axis=1), axis=0),
        assignments.cluster,
    )


def test_large_vocabulary_is_clustered_without_dimensionality_reduction(
    spark, tmp_path
):
    # 60 groups of 5 identical posts. Each group has its own unique words and repeats one of 3 shared topic words.
    group_words_expr = "transform(sequence(1, 2250), n -> concat(id % 60, '_', n))"
    posts_df = spark.range(300).selectExpr(
        "id AS post_id",
        f"{group_words_expr} || array_repeat(string(id % 3), 60) AS keywords",
    )
    assignments = by_post(clusters.cluster_posts(posts_df, str(tmp_path / "model")))
    assert spark.read.parquet(str(tmp_path / "model")).count() == 135_003
    assert set(assignments.terms) == {2251}

    groups = np.arange(300) % 60
    vectors = pd.DataFrame(
        np.hstack((np.eye(60)[groups] * 2250**0.5, np.eye(3)[groups % 3] * 60))
        / 5850**0.5
    )
    assert_good_clusters(vectors, assignments.cluster)


def test_new_posts_are_assigned_to_saved_centroids(spark, tmp_path):
    posts_df = create_df(
        spark,
        KEYWORDS_SCHEMA,
        [(n, ["a", "b"] if n % 2 else ["x", "y"]) for n in range(12)],
    )
    cluster_by_post = dict(
        rows(
            clusters.cluster_posts(posts_df, str(tmp_path / "model")),
            "post_id",
            "cluster",
        )
    )
    assigned_df = clusters.assign_clusters(
        create_df(spark, KEYWORDS_SCHEMA, [(20, ["y"]), (21, ["a", "new"])]),
        str(tmp_path / "model"),
    )
    assert cluster_by_post[0] != cluster_by_post[1]
    assert rows(assigned_df, "post_id", "cluster") == [
        (20, cluster_by_post[0]),
        (21, cluster_by_post[1]),
    ]


def test_spelling_variants_are_nearest_neighbours_without_cooccurring(spark):
    # Synthetic corpus: each subject has two spellings and 6 context words drawn from a shared pool of 40.
    rng = Random(1)
    context_words = [
        rng.sample([f"common{n}" for n in range(40)], 6) for _ in range(15)
    ]
    posts = []
    for post_id in range(1500):
        subject = rng.randrange(15)
        left_word, *right_words = rng.sample(context_words[subject], 3)
        posts.append(
            (
                post_id,
                [left_word, f"{rng.choice(['one', 'two'])}{subject}", *right_words],
            )
        )
    vectors = word_vectors.learn_vectors(
        create_df(spark, KEYWORDS_SCHEMA, [*posts, (-1, []), (-2, ["rare"])])
    )
    nearest = dict(
        rows(word_vectors.find_related_words(vectors, k=1), "word", "related_word")
    )
    assert all(
        nearest[f"one{n}"] == f"two{n}" and nearest[f"two{n}"] == f"one{n}"
        for n in range(15)
    )


def test_rare_spelling_variant_is_matched_by_rare_context_words(spark, tmp_path):
    # Synthetic corpus: 1,331 frequent words, plus two spellings whose shared context words each occur only twice.
    frequent_words, rare_words = (
        list(map("".join, product(alphabet, repeat=3)))
        for alphabet in ("abcdefghijk", "wxyz")
    )
    rng = Random(2)
    titles = [" ".join(rng.choices(frequent_words, k=30)) for _ in range(400)] + [
        "colour"
    ] * 50
    for spelling, start in product(("colour", "kulr"), range(0, 24, 8)):
        titles.append(
            " ".join(
                [
                    *rare_words[start : start + 4],
                    spelling,
                    *rare_words[start + 4 : start + 8],
                ]
            )
        )
    submissions = [
        dict(post_id=n, community="c", fetched_at=timestamp_at(), title=title)
        for n, title in enumerate(titles)
    ]
    related_df = queries.related_keywords(
        spark, write_tables(tmp_path, submissions=submissions)
    )
    assert rows(
        related_df.where("word = 'colour' AND rank = 1"),
        "related_word",
        "related_count",
    ) == [("kulr", 3)]
