"""Models learned from the votes, with Spark ML pipelines.

Text features are hashed token counts weighted by IDF, so the feature space
has a fixed size however many distinct words appear; training and scoring
run as distributed Spark jobs.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.feedback import NEGATIVE, POSITIVE

TEXT_FEATURES = 1 << 16
HOLDOUT_FRACTION = 0.2


def _text(*cols):
    return F.concat_ws(" ", *[F.concat(F.lit(f"{c}:"), F.coalesce(F.col(c), F.lit(""))) if c == "datamodel_name"
                              else F.coalesce(F.col(c), F.lit("")) for c in cols])


def _text_stages(input_col: str):
    tok = RegexTokenizer(inputCol=input_col, outputCol="__tokens", pattern=r"[^\p{L}\p{Nd}:_]+",
                         toLowercase=True)
    tf = HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=TEXT_FEATURES)
    idf = IDF(inputCol="__tf", outputCol="features", minDocFreq=1)
    return [tok, tf, idf]


def _split(df: DataFrame, seed: int):
    # By content: copies of a vote never end up on both sides.
    key = F.xxhash64(F.col("text"), F.lit(seed))
    holdout = F.pmod(key, F.lit(5)) == 0
    return df.where(~holdout), df.where(holdout)


def reason_code_model(votes: DataFrame, model_path: str | None = None, seed: int = 7):
    """Fit reason-code prediction on labelled negative votes.

    ``votes``: doc_id, feedback_reason, utterance, feedback_details,
    datamodel_name, lsql.  A fifth of the labelled votes (by a hash of
    their text) is held out.  Returns (model, metrics) where metrics holds the
    held-out accuracy and that of always predicting the most frequent code.
    """
    labelled = (votes.where(F.col("feedback_reason").isNotNull())
                .withColumn("text", _text("utterance", "feedback_details", "datamodel_name", "lsql")))
    train, test = _split(labelled, seed)
    indexer = StringIndexer(inputCol="feedback_reason", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(maxIter=30, regParam=0.01, family="multinomial")
    pipeline = Pipeline(stages=[*_text_stages("text"), indexer, lr])
    model = pipeline.fit(train)
    labels = model.stages[3].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_reason", labels=labels)
    model = PipelineModel(stages=[*model.stages, back])
    scored = model.transform(test)
    top = train.groupBy("feedback_reason").count().orderBy(F.desc("count"), "feedback_reason").first()
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_reason") == F.col("feedback_reason")).alias("hits"),
        F.count_if(F.col("feedback_reason") == F.lit(top[0] if top else None)).alias("baseline_hits")).first()
    n = stats["n"] or 0
    metrics = {"holdout_rows": n,
               "accuracy": (stats["hits"] / n) if n else None,
               "baseline_accuracy": (stats["baseline_hits"] / n) if n else None,
               "most_frequent_code": top[0] if top else None}
    if model_path:
        save_with_metrics(model, metrics, model_path)
    return model, metrics


def save_with_metrics(model: PipelineModel, metrics: dict, model_path: str) -> None:
    """Save the fitted model and, in its ``metrics`` sub-folder, one JSON row
    of held-out metrics (written by Spark, so any shared file system works)."""
    model.save(model_path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(
        f"{model_path.rstrip('/')}/metrics")


def read_metrics(spark: SparkSession, model_path: str) -> dict:
    """The held-out metrics saved beside a model."""
    return json.loads(spark.read.text(f"{model_path.rstrip('/')}/metrics").first()[0])


def predict_reason_codes(votes: DataFrame, model: PipelineModel) -> DataFrame:
    """(doc_id, predicted_reason) for negative votes lacking a reason code."""
    unlabelled = (votes.where(F.col("feedback_reason").isNull())
                  .withColumn("text", _text("utterance", "feedback_details", "datamodel_name", "lsql")))
    return model.transform(unlabelled).select("doc_id", "predicted_reason")


def negative_vote_model(feedback: DataFrame, model_path: str | None = None, seed: int = 11):
    """Fit P(thumbs-down) from question, data model and generated SQL.

    Trained on positive/negative rows of feedback_with_lsql; a fifth is held
    out and its area under the ROC curve reported.  Returns (model, metrics).
    """
    rows = (feedback.where(F.col("feedback_category").isin(POSITIVE, NEGATIVE))
            .withColumn("label", (F.col("feedback_category") == NEGATIVE).cast("double"))
            .withColumn("text", _text("utterance", "datamodel_name", "lsql")))
    train, test = _split(rows, seed)
    lr = LogisticRegression(maxIter=30, regParam=0.01)
    model = Pipeline(stages=[*_text_stages("text"), lr]).fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    metrics = {"holdout_auc": auc}
    if model_path:
        save_with_metrics(model, metrics, model_path)
    return model, metrics


def score_negative_risk(answers: DataFrame, model: PipelineModel) -> DataFrame:
    """``answers`` (utterance, datamodel_name, lsql and other columns) with
    p_negative, the predicted thumbs-down chance, in place of the SQL text."""
    scored = model.transform(answers.withColumn("text", _text("utterance", "datamodel_name", "lsql")))
    return scored.select(
        *[c for c in answers.columns if c != "lsql"],
        vector_to_array("probability")[1].alias("p_negative"),
        (F.col("prediction") == 1.0).alias("predicted_negative"))
