"""A sentiment classifier trained on human judgements, and its evaluation.

Labels.  A judgement's label is its text trimmed and upper-cased; a comment's
human label is the one most of its judgements give (ties are left out).
Comments whose comment_id is a multiple of 5 are held out for evaluation; the
rest of the labelled current comments train the model.

Model.  Logistic regression over the words of the comment's own text, hashed to a
fixed number of features so that no vocabulary is gathered.  Its penalty keeps the
few words that tell labels apart; the penalty's strength is chosen by
cross-validation on the training comments alone.  The fitted pipeline is saved under
the shared folder for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.functions.text import sentiment_tokens
from blogmart.operators.versions import current_comments
from blogmart.plans.blog import Blog
from blogmart.plans.sentiment_jobs import human_labels
from blogmart.session import new_run_folder, shared_root

HOLDOUT_MODULUS = 5
LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL")
PENALTIES = (0.003, 0.01, 0.03)
CV_FOLDS = 2
NUM_FEATURES = 1 << 16


def is_holdout(comment_id) -> F.Column:
    return (comment_id % HOLDOUT_MODULUS) == 0


def with_words(comments: DataFrame) -> DataFrame:
    """``comment_id`` and the words of the text; a missing text has none, since a caller's
    filter on the prediction may be evaluated before the one on the text."""
    words = F.coalesce(sentiment_tokens(F.col("content")), F.array().cast("array<string>"))
    return comments.select("comment_id", words.alias("words"))


def current_texts(blog: Blog) -> DataFrame:
    return blog.current_comments("content").where(F.col("content").isNotNull()).select(
        "comment_id", "content")


def labelled_comments(blog: Blog) -> DataFrame:
    """Current comments that people labelled: their words and ``human_label``.

    The few labelled comments are picked before versions are compared.
    """
    labels = human_labels(blog.labels)
    rows = blog.comments.select("comment_id", "ingested_at", "content").join(
        labels.select("comment_id"), "comment_id", "left_semi")
    texts = current_comments(rows).where(F.col("content").isNotNull()).select("comment_id", "content")
    return with_words(texts).join(labels, "comment_id")


def build_pipeline(penalty: float) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        StringIndexer(inputCol="human_label", outputCol="label_index", stringOrderType="alphabetAsc",
                      handleInvalid="skip"),
        LogisticRegression(featuresCol="features", labelCol="label_index", regParam=penalty,
                           elasticNetParam=0.5, maxIter=50)])


def choose_penalty(train: DataFrame) -> float:
    """The penalty with the best mean accuracy over folds of the training set."""
    fold = F.pmod(F.xxhash64("comment_id"), F.lit(CV_FOLDS))

    def accuracy(penalty: float) -> float:
        right = []
        for k in range(CV_FOLDS):
            model = build_pipeline(penalty).fit(train.where(fold != k))
            right.append(model.transform(train.where(fold == k)).agg(
                F.avg((F.col("prediction") == F.col("label_index")).cast("double"))).collect()[0][0] or 0.0)
        return sum(right) / len(right)
    return max(PENALTIES, key=accuracy)


def fit(labelled: DataFrame, model_path: str) -> PipelineModel:
    """Fit on the labelled training comments (a small share of all comments),
    checkpointed once because cross-validation reads them several times."""
    shared_root(labelled.sparkSession)
    train = labelled.where(~is_holdout(F.col("comment_id"))).checkpoint()
    model = build_pipeline(choose_penalty(train)).fit(train)
    model.save(model_path)
    return model


def predict(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """``comment_id`` and ``predicted_label`` of every row; a human label is never looked at."""
    features, indexer, regression = model.stages
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return back.transform(regression.transform(features.transform(comments))).select(
        "comment_id", "predicted_label")


def _train(spark: SparkSession, labelled: DataFrame) -> PipelineModel:
    return fit(labelled, new_run_folder(spark, "model") + "/sentiment_classifier")


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on human labels (ids not multiples of 5) and label every current comment."""
    blog = Blog(spark, data_dir)
    return predict(_train(spark, labelled_comments(blog)), with_words(current_texts(blog)))


def classification_report(pairs: DataFrame) -> DataFrame:
    """Precision, recall and F1 per label and their macro average from
    (human_label, predicted_label) pairs."""
    rows = []
    for label in LABELS:
        rows.append(pairs.agg(
            F.lit(label).alias("label"),
            F.count_if(F.col("human_label") == label).alias("n_support"),
            F.count_if((F.col("human_label") == label) & (F.col("predicted_label") == label))
            .alias("tp"),
            F.count_if(F.col("predicted_label") == label).alias("n_predicted")))
    per = rows[0]
    for r in rows[1:]:
        per = per.unionByName(r)
    precision = F.when(F.col("n_predicted") > 0, F.col("tp") / F.col("n_predicted")).otherwise(0.0)
    recall = F.when(F.col("n_support") > 0, F.col("tp") / F.col("n_support")).otherwise(0.0)
    per = per.select("label", "n_support", precision.alias("precision"), recall.alias("recall"))
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    macro = per.agg(F.lit("MACRO").alias("label"), F.sum("n_support").alias("n_support"),
                    F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                    F.avg("f1").alias("f1"))
    return per.unionByName(macro)


def sentiment_classifier_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision, recall and F1 per label and macro-averaged."""
    labelled = labelled_comments(Blog(spark, data_dir))
    model = _train(spark, labelled)
    holdout = labelled.where(is_holdout(F.col("comment_id")))
    return classification_report(holdout.select("comment_id", "human_label").join(
        predict(model, holdout), "comment_id"))
