"""A three-label sentiment classifier learned from star-rated texts.

Gold labels: 1 or 2 stars Negative, 3 Neutral, 4 or 5 Positive.  Texts whose
``(text_id div 3) mod 5`` is 0 are held out for testing; the rest train a
Spark ML pipeline: lower-cased word tokens, a word-count vocabulary of the
words seen in at least two texts, and multinomial Naive Bayes.  Naive Bayes
trains in one aggregation pass and, on these texts, labels the held-out set
more accurately than logistic regression over TF-IDF did.  The fitted
pipeline is saved to the shared folder for batch scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.scoring import LABELS
from moodlake.session import prepare, run_dir
from moodlake.sources.tables import read_table

WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"


def labeled_texts(rated_texts: DataFrame) -> DataFrame:
    """One row per text_id with stars and text; conflicting star values dropped."""
    per_text = (rated_texts.where(F.col("stars").isNotNull() & F.col("text").isNotNull())
                .groupBy("text_id")
                .agg(F.min("stars").alias("_lo"), F.max("stars").alias("_hi"),
                     F.min("text").alias("text")))
    stars = F.col("_lo")
    label = F.when(stars <= 2, 0.0).when(stars == 3, 1.0).otherwise(2.0)
    return (per_text.where(F.col("_lo") == F.col("_hi"))
            .select("text_id", "text", label.alias("label")))


def is_test(text_id: str = "text_id") -> F.Column:
    return F.pmod(F.floor(F.col(text_id) / 3), F.lit(5)) == 0


def sentiment_pipeline(vocab_size: int = 1 << 18, min_df: float = 2.0,
                       smoothing: float = 1.0) -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN,
                           toLowercase=True, minTokenLength=1)
    counts = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocab_size,
                             minDF=min_df)
    nb = NaiveBayes(modelType="multinomial", smoothing=smoothing, labelCol="label",
                    featuresCol="features")
    return Pipeline(stages=[words, counts, nb])


def label_name(prediction: str = "prediction") -> F.Column:
    p = F.col(prediction)
    return (F.when(p == 0.0, F.lit(LABELS[0])).when(p == 1.0, F.lit(LABELS[1]))
            .otherwise(F.lit(LABELS[2])))


def train_and_label(rated_texts: DataFrame, model_dir: str | None = None
                    ) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training texts, label the held-out texts, optionally save."""
    data = labeled_texts(rated_texts)
    train, test = data.where(~is_test()), data.where(is_test())
    model = sentiment_pipeline().fit(train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(test)
    gold = (F.when(F.col("label") == 0.0, F.lit(LABELS[0]))
            .when(F.col("label") == 1.0, F.lit(LABELS[1])).otherwise(F.lit(LABELS[2])))
    return model, scored.select("text_id", gold.alias("gold"), label_name().alias("predicted"))


def run_train_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on rated texts, store the model, return the held-out predictions."""
    prepare(spark)
    base = run_dir(spark, "sentiment_classifier")
    _, labelled = train_and_label(read_table(spark, root, "rated_texts"), f"{base}/model")
    labelled.write.mode("overwrite").parquet(f"{base}/test_predictions")
    return spark.read.parquet(f"{base}/test_predictions")


def load_classifier(path: str) -> PipelineModel:
    return PipelineModel.load(path)
