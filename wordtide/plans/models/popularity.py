"""Predict whether a post will become popular from the features available at its first fetch."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, HOUR, valid_epoch_or_null
from wordtide.operators.keywords import distinct_words
from wordtide.operators.posts import get_first_seen_posts

POPULAR_SCORE_THRESHOLD = 10


def traits() -> Column:
    """Build a post's feature tokens. Votes, comments and awards are excluded to avoid target leakage."""
    features = {
        "community": F.col("community"),
        "video": F.col("is_video"),
        "hours": F.floor(valid_epoch_or_null(F.col("created_utc")) % DAY / (2 * HOUR)),
        "body": F.floor(F.log10(F.length("text_content") + 1)),
    }
    tokens = (
        F.concat_ws("", F.lit(f"{name}="), feature.cast("string"))
        for name, feature in features.items()
    )
    return F.concat(F.array(*tokens), distinct_words("title"))


def build_labelled_posts(
    submissions: DataFrame, score_threshold: int = POPULAR_SCORE_THRESHOLD
) -> DataFrame:
    """Return each post's ``traits`` from its earliest fetch, with a ``popular`` label based on its latest score."""
    labels = submissions.groupBy("post_id").agg(
        (F.max_by("score", "fetched_at") >= score_threshold).alias("popular")
    )
    return (
        get_first_seen_posts(submissions)
        .select("post_id", traits().alias("traits"))
        .join(labels.dropna(), "post_id")
    )


class PopularityModel:
    """Logistic regression on hashed ``traits``, saved in ``folder``. ``width`` sets the number of features."""

    def __init__(self, folder: str):
        self.folder = folder

    def fit(
        self,
        posts: DataFrame,
        width: int = 1 << 16,
        prior_strength: float = 8.0,
        max_iter: int = 25,
    ) -> None:
        """Train on labelled posts and save the model to a new folder.

        The L2 penalty corresponds to a fixed prior: it shrinks the weights of rare features and weakens as the
        training set grows.
        """
        # Laplace smoothing: one empty example per class keeps the odds finite for any label distribution.
        pseudo_examples = posts.sparkSession.range(2, numPartitions=1).select(
            F.array().cast("array<string>"), "id"
        )
        examples = posts.select(
            "traits", F.col("popular").cast("double").alias("label")
        ).union(pseudo_examples)
        regression = LogisticRegression(
            regParam=prior_strength / examples.count(),
            standardization=False,
            maxIter=max_iter,
            tol=1e-4,
        )
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=width, binary=True
        )
        Pipeline(stages=[hashing_tf, regression]).fit(examples).save(self.folder)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Load the saved model and add the ``probability`` that each post becomes popular."""
        predictions = PipelineModel.load(self.folder).transform(posts)
        return predictions.select(
            *posts.columns,
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute ROC AUC, the probability that a popular post is ranked above a non-popular one."""
    labelled = predictions.withColumn("label", F.col("popular").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
