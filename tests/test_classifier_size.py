"""Test the community classifier's shuffle volume on many communities with overlapping vocabulary."""

from tests.helpers import create_df, rows, measure_shuffle_write
from wordtide.plans.models.community import CommunityClassifier
from wordtide.storage import stored


def test_scoring_does_not_shuffle_post_community_cross_product(spark, tmp_path):
    num_communities = 600
    num_posts = 1800
    predictions = []
    records = [
        (n, ["common", f"own{n % num_communities}"], f"c{n % num_communities}")
        for n in range(num_posts)
    ]
    posts_df = stored(
        create_df(
            spark, "post_id bigint, keywords array<string>, community string", records
        )
    )
    classifier = CommunityClassifier(spark, str(tmp_path))
    classifier.fit(posts_df)
    shuffle_records, _ = measure_shuffle_write(
        spark,
        lambda: predictions.extend(
            rows(classifier.predict(posts_df), "post_id", "predicted")
        ),
    )
    assert predictions == [(post_id, community) for post_id, _, community in records]
    assert 0 < shuffle_records < num_communities * num_posts / 10
