"""Learning from posts with Spark ML: category classification and trend-status forecasting.

Both models are trained and applied as Spark ML pipelines, so features,
training statistics and predictions stay distributed. Multinomial Naive
Bayes trains in a single aggregation pass over the hashed term counts;
logistic regression iterates over a small, cached per-title feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators import replay
from postpulse.operators import trends as tr
from postpulse.session import materialize

# Hashed vocabulary size for title and content terms.
TEXT_FEATURES = 1 << 16
# A post is held out for evaluation when its id ends in one of these hex digits.
HELD_OUT_DIGITS = ["0", "1"]


def labelled_posts(posts: DataFrame) -> DataFrame:
    """One row per post id with ``label`` (trimmed, lower-cased category), ``text`` and ``held_out``."""
    unique = posts.dropDuplicates(["post_id"])
    return unique.select(
        "post_id",
        F.lower(F.trim(F.col("category"))).alias("label"),
        F.concat_ws(" ", F.col("title"), F.col("content")).alias("text"),
        F.lower(F.substring(F.col("post_id"), -1, 1)).isin(HELD_OUT_DIGITS).alias("held_out"),
        (F.col("title").isNull() & F.col("content").isNull()).alias("no_text"),
    ).where(F.col("label").isNotNull() & ~F.col("no_text"))


def category_pipeline(smoothing: float = 0.1) -> Pipeline:
    """Words of title and content as hashed term counts, multinomial Naive Bayes.

    Training is one aggregation of term counts per label (plus the label
    index), so it costs two passes over the training posts at any scale.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=TEXT_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def classify_categories(posts: DataFrame) -> DataFrame:
    """Train on posts that are not held out and predict the category of every held-out post.

    Returns ``post_id, predicted, label``; ``predicted`` is always a label
    seen in training. Without posts to train on there are no predictions.
    """
    data = labelled_posts(posts)
    train = data.where(~F.col("held_out")).cache()
    try:
        if train.isEmpty():
            return posts.sparkSession.createDataFrame([], "post_id string, predicted string, label string")
        model = category_pipeline().fit(train)
    finally:
        train.unpersist()
    labels = model.stages[0].labels
    # Without the label index, which skips categories that training never saw.
    predicted = PipelineModel(model.stages[1:]).transform(data.where("held_out"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(predicted).select("post_id", "predicted", "label")


FORECAST = (
    "run_id long, as_of timestamp, title string, mentions double, trend_score double, velocity double, "
    "probability double, predicted boolean, actual boolean"
)
FORECAST_FEATURES = [
    "previous_mentions",
    "mentions",
    "total_score",
    "avg_score",
    "total_comments",
    "avg_upvote_ratio",
    "time_diff_hours",
    "velocity",
    "trend_score",
    "source_count",
    "community_count",
]
RISING_STATUSES = ["viral", "rising"]


def forecast_examples(posts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per (run, title) of each run's window: current metrics, mentions in the window before, and
    whether the title is viral or rising in the next window of the same length (with the run's
    minimum mentions). ``outcome_at`` is the end of that next window; the label is null where it
    lies after the latest post, as the outcome isn't known yet.

    ``schedule`` holds ``run_order, run_id, as_of, window_hours, min_mentions``;
    both windows of every run are computed in one pass each over the posts.
    """
    current = replay.run_summaries(replay.run_windows(posts, schedule))
    current = tr.score_topics(current, keys=replay.RUN_KEYS)
    before = schedule.withColumn(
        "as_of", F.col("as_of") - F.make_dt_interval(hours=F.col("window_hours").cast("int"))
    )
    previous = replay.run_summaries(replay.run_windows(posts, before)).select(
        "run_order", "title", F.col("mentions").alias("previous_mentions")
    )
    current = current.join(previous, ["run_order", "title"], "left")
    nxt_schedule = schedule.withColumn(
        "as_of", F.col("as_of") + F.make_dt_interval(hours=F.col("window_hours").cast("int"))
    )
    upcoming = replay.run_trends(replay.run_summaries(replay.run_windows(posts, nxt_schedule)))
    label = upcoming.where(F.col("status").isin(RISING_STATUSES)).select(
        "run_order", "title", F.lit(1.0).alias("label")
    )
    outcomes = nxt_schedule.select("run_order", F.col("as_of").alias("outcome_at"))
    latest = posts.select(F.max("timestamp")).scalar()
    examples = (
        current.join(label, ["run_order", "title"], "left")
        .join(outcomes, "run_order")
        .withColumn("label", F.when(F.col("outcome_at") <= latest, F.coalesce("label", F.lit(0.0))))
    )
    return examples.select(
        "run_order",
        "run_id",
        "as_of",
        "title",
        *[
            F.nanvl(F.col(c).cast("double"), F.lit(0.0)).alias(c)
            for c in FORECAST_FEATURES
            if c not in ("source_count", "community_count", "previous_mentions")
        ],
        F.coalesce(F.col("previous_mentions"), F.lit(0)).cast("double").alias("previous_mentions"),
        F.size("sources").cast("double").alias("source_count"),
        F.size("subreddits").cast("double").alias("community_count"),
        "outcome_at",
        "label",
    ).na.fill(0.0, subset=FORECAST_FEATURES)


def forecast_pipeline() -> Pipeline:
    """Log-scaled engagement metrics, standardised, into a logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in FORECAST_FEATURES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01
            ),
        ]
    )


def _log_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"log_{c}": F.signum(F.col(c)) * F.log1p(F.abs(F.col(c))) for c in FORECAST_FEATURES}
    )


def balanced(examples: DataFrame) -> DataFrame:
    """Weight examples so both outcomes carry equal total weight (few titles go viral).

    The two class sizes are counted once and applied as constants.
    """
    counts = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("pos")).first()
    n, pos = float(counts["n"]), float(counts["pos"])
    positive = n / (2.0 * max(pos, 1.0))
    negative = n / (2.0 * max(n - pos, 1.0))
    return examples.withColumn("weight", F.when(F.col("label") == 1.0, positive).otherwise(negative))


def forecast_status(examples: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Train on the earlier runs, predict for the later ones (a time-ordered hold-out).

    Returns one row per (run, title) of the held-out runs with the predicted
    probability of becoming viral or rising, the prediction and the outcome
    (null while unknown). Only runs whose outcome was known when the first
    held-out run took place are learned from. Where there are none, nothing is predicted.
    """
    examples = materialize(examples)
    runs = examples.select("run_order").distinct()
    # Without any run there is no quantile.
    cut = next(iter(runs.approxQuantile("run_order", [train_fraction], 0.0)), 0)
    prepared = _log_features(examples)
    test = prepared.where(F.col("run_order") > F.lit(cut))
    first_test = test.select(F.min("as_of")).scalar()
    known = F.col("label").isNotNull() & (F.col("outcome_at") <= first_test)
    learned = prepared.where((F.col("run_order") <= F.lit(cut)) & known)
    if learned.isEmpty():
        return examples.sparkSession.createDataFrame([], FORECAST)
    train = balanced(learned).cache()
    try:
        model = forecast_pipeline().fit(train)
    finally:
        train.unpersist()
    probability = linear_probability(model)
    return test.select(
        "run_id",
        "as_of",
        "title",
        "mentions",
        "trend_score",
        "velocity",
        probability.alias("probability"),
        (probability > F.lit(0.5)).alias("predicted"),
        (F.col("label") == 1.0).alias("actual"),
    )


def linear_probability(model) -> Column:
    """The fitted pipeline's probability of the positive class as a column expression.

    Standardisation and the logistic function are written out from the
    fitted means, deviations, coefficients and intercept, so scoring stays
    a code-generated expression and no model object is shipped to tasks.
    """
    scaler, regression = model.stages[1], model.stages[2]
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights, intercept = regression.coefficients.toArray(), float(regression.intercept)
    margin = F.lit(intercept)
    for name, mean, std, weight in zip(FORECAST_FEATURES, means, stds, weights):
        if std > 0:
            margin = margin + F.lit(float(weight)) * (F.col(f"log_{name}") - F.lit(float(mean))) / F.lit(float(std))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
