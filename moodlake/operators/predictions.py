"""Operators over stored model outputs: probabilities, labels and checks.

Model outputs hold five logits per (record_key, model_version); exact repeated
rows collapse first.  Every roll-up here is a grouped aggregation with
map-side partial aggregation; none needs a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions import scoring

DEFAULT_VERSION = "bert5-v1"
SECOND_VERSION = "bert5-v2"


def distinct_outputs(model_outputs: DataFrame) -> DataFrame:
    """Model output rows with exact repeats collapsed."""
    return model_outputs.select("record_key", "model_version", "logits").distinct()


def valid_outputs(model_outputs: DataFrame) -> DataFrame:
    """Model outputs whose logits are five finite numbers, i.e. those with a label.

    Filter with this instead of on a derived label or probability: a filter on
    a derived column is pushed below its projection and would repeat the whole
    softmax inside the filter.
    """
    return model_outputs.where(scoring.logits_valid("logits"))


def score_probabilities(model_outputs: DataFrame) -> DataFrame:
    """Negative, Neutral and Positive probabilities per (record_key, model_version)."""
    return scoring.with_probabilities(distinct_outputs(model_outputs), "logits").select(
        "record_key", "model_version", "Negative", "Neutral", "Positive")


def label_from_logits(model_outputs: DataFrame) -> DataFrame:
    """Three-way label and five-class star rating per (record_key, model_version)."""
    return scoring.with_label(distinct_outputs(model_outputs), "logits", "Sentiments",
                              "stars").select("record_key", "model_version", "Sentiments",
                                              "stars")


def labels_of_version(model_outputs: DataFrame, version: str = DEFAULT_VERSION) -> DataFrame:
    """(record_key, Sentiments) of one model version; the version filter reaches the scan."""
    return (label_from_logits(model_outputs.where(F.col("model_version") == version))
            .select("record_key", "Sentiments"))


def attach_predictions(articles: DataFrame, model_outputs: DataFrame,
                       model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Attach one version's labels to news records by record key, never by position.

    One row per record; records without a prediction, or with invalid logits,
    get a NULL label.  Predictions matching no record are not output.
    """
    labels = labels_of_version(model_outputs, model_version)
    left = articles.select("record_key", "url", F.col("description").alias("public_post_comments"))
    return left.join(labels, "record_key", "left").select(
        "record_key", "url", "public_post_comments", "Sentiments")


def prediction_count_check(record_keys: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Per model version: records, predicted, missing, extra and repeated keys.

    ``record_keys`` has one column ``record_key``; it is treated as a set.
    A version is publishable when nothing is missing, extra or repeated.
    """
    records = record_keys.select("record_key").distinct()
    preds = (model_outputs.select("model_version", "record_key", "logits", "scored_at")
             .distinct()
             .groupBy("model_version", "record_key")
             .agg(F.count(F.lit(1)).alias("rows")))
    matched = preds.join(records.withColumn("_record", F.lit(True)), "record_key", "left")
    n_records = records.select(F.count(F.lit(1))).scalar()
    per_version = matched.groupBy("model_version").agg(
        F.count("_record").alias("predicted"),
        F.count(F.when(F.col("_record").isNull(), True)).alias("extra"),
        F.count(F.when(F.col("rows") >= 2, True)).alias("repeated"))
    return per_version.select(
        "model_version",
        n_records.alias("records"),
        "predicted",
        (n_records - F.col("predicted")).alias("missing"),
        "extra", "repeated",
        ((n_records - F.col("predicted") == 0) & (F.col("extra") == 0)
         & (F.col("repeated") == 0)).alias("publishable"))


def model_version_agreement(model_outputs: DataFrame, first: str = DEFAULT_VERSION,
                            second: str = SECOND_VERSION) -> DataFrame:
    """Label pairs of two versions over records scored by both."""
    labels = label_from_logits(model_outputs.where(F.col("model_version").isin(first, second)))
    per_record = labels.groupBy("record_key").agg(
        F.max(F.when(F.col("model_version") == first, 1)).alias("_has1"),
        F.max(F.when(F.col("model_version") == second, 1)).alias("_has2"),
        F.max(F.when(F.col("model_version") == first, F.col("Sentiments"))).alias("label_v1"),
        F.max(F.when(F.col("model_version") == second, F.col("Sentiments"))).alias("label_v2"))
    return (per_record.where(F.col("_has1").isNotNull() & F.col("_has2").isNotNull())
            .groupBy("label_v1", "label_v2").agg(F.count(F.lit(1)).alias("records")))


def star_distribution(model_outputs: DataFrame) -> DataFrame:
    """Records per (model_version, stars) and their share within the version."""
    counts = (label_from_logits(model_outputs)
              .groupBy("model_version", "stars")
              .agg(F.countDistinct("record_key").alias("records")))
    # The window runs over the small aggregated table, one row per star value.
    total = F.sum("records").over(Window.partitionBy("model_version"))
    return counts.select("model_version", "stars", "records",
                         (F.col("records") / total).alias("share"))


def gold_labels(rated_texts: DataFrame) -> DataFrame:
    """Human labels: one per text_id with stars; ids with conflicting stars dropped."""
    per_text = (rated_texts.where(F.col("stars").isNotNull())
                .groupBy("text_id")
                .agg(F.min("stars").alias("_lo"), F.max("stars").alias("_hi")))
    stars = F.col("_lo")
    gold = (F.when(stars <= 2, F.lit("Negative")).when(stars == 3, F.lit("Neutral"))
            .otherwise(F.lit("Positive")))
    return (per_text.where(F.col("_lo") == F.col("_hi"))
            .select("text_id", gold.alias("gold")))


def rated_key(text_id: str) -> Column:
    """Record key of a rated text in the model outputs: 'rated-{text_id}'."""
    return F.concat(F.lit("rated-"), F.col(text_id).cast("string"))


def scorer_accuracy(rated_texts: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Confusion counts of stored labels against human star ratings, per version.

    Texts without a valid prediction of a version form its NULL group, computed
    as the gold total minus the texts with a label, so no texts-by-versions
    product is built.
    """
    gold = gold_labels(rated_texts).withColumn("record_key", rated_key("text_id"))
    valid = label_from_logits(valid_outputs(model_outputs)).select(
        "record_key", "model_version", "Sentiments")
    labelled = (gold.join(valid, "record_key", "inner")
                .groupBy("model_version", "gold", F.col("Sentiments").alias("predicted"))
                .agg(F.count(F.lit(1)).alias("texts")))
    gold_totals = gold.groupBy("gold").agg(F.count(F.lit(1)).alias("_total"))
    # One row per (version, gold label): versions times the three fixed labels.
    versions = model_outputs.select("model_version").distinct()
    pairs = versions.select("model_version",
                            F.explode(F.array(*[F.lit(x) for x in scoring.LABELS])).alias("gold"))
    with_label = (labelled.groupBy("model_version", "gold")
                  .agg(F.sum("texts").alias("_labelled")))
    unlabelled = (pairs.join(F.broadcast(gold_totals), "gold", "inner")
                  .join(with_label, ["model_version", "gold"], "left")
                  .select("model_version", "gold",
                          F.lit(None).cast("string").alias("predicted"),
                          (F.col("_total") - F.coalesce(F.col("_labelled"), F.lit(0)))
                          .cast("long").alias("texts"))
                  .where(F.col("texts") > 0))
    return labelled.unionByName(unlabelled)


def labels_of_both(model_outputs: DataFrame, current: str, candidate: str) -> DataFrame:
    """(record_key, old_label, new_label): each record's valid labels of two versions."""
    chosen = model_outputs.where(F.col("model_version").isin(current, candidate))
    return label_from_logits(valid_outputs(chosen)).groupBy("record_key").agg(
        F.max(F.when(F.col("model_version") == current, F.col("Sentiments"))).alias("old_label"),
        F.max(F.when(F.col("model_version") == candidate, F.col("Sentiments"))).alias("new_label"))


def candidate_wins(labels: DataFrame, rated_texts: DataFrame) -> bool:
    """Whether the new labels agree with human ratings at least as often as the old ones,
    over the rated texts that have both.  Without such texts they don't."""
    gold = gold_labels(rated_texts).select(rated_key("text_id").alias("record_key"), "gold")
    both = labels.where("old_label IS NOT NULL AND new_label IS NOT NULL").join(gold, "record_key")
    seen = both.agg(F.count_if(F.col("old_label") == F.col("gold")).alias("old"),
                    F.count_if(F.col("new_label") == F.col("gold")).alias("new"),
                    F.count(F.lit(1)).alias("texts")).first()
    return seen.texts > 0 and seen.new >= seen.old
