"""Manual review labels: agreement, current verdicts, rule precision, a learned link classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions import rules
from jobsieve.functions.text import normalize_title
from jobsieve.operators.classify import classify


def review_agreement(labels: DataFrame) -> DataFrame:
    return labels.groupBy("source", "href").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.count(F.when(F.col("is_vacancy"), 1)).cast("bigint").alias("n_yes"),
        F.count(F.when(~F.col("is_vacancy"), 1)).cast("bigint").alias("n_no"),
        F.count(F.when(F.col("is_vacancy").isNull(), 1)).cast("bigint").alias("n_undecided"),
    ).withColumn("conflict", (F.col("n_yes") > 0) & (F.col("n_no") > 0))


def latest_review_verdict(labels: DataFrame, *also: str) -> DataFrame:
    """Per link, the decided review with the greatest (reviewed_at, review_id), with its columns ``also``.

    ``max(struct)`` is a partial aggregate: no window sorts a link's reviews.
    """
    latest = (
        labels.filter(F.col("is_vacancy").isNotNull())
        .groupBy("source", "href")
        .agg(F.max(F.struct("reviewed_at", "review_id", "is_vacancy", "reviewer", *also)).alias("_l"))
    )
    return latest.select(
        "source", "href", "_l.review_id", "_l.is_vacancy", "_l.reviewer", "_l.reviewed_at", *[f"_l.{c}" for c in also]
    )


def rule_verdicts(links: DataFrame) -> DataFrame:
    """Today's rule verdict for reviewed links: normalised title, raw title as description, href as url."""
    prepared = links.withColumn("_raw_title", F.col("title")).withColumn(
        "title", normalize_title(F.col("title"))
    )
    return classify(prepared, description="_raw_title", url="href").drop("_raw_title")


def rule_precision_by_source(labels: DataFrame, config: DataFrame) -> DataFrame:
    """Rule verdict against the current reviewer verdict of each link, per source.

    Sources in ``config`` are listed even without reviewed links.
    """
    current = latest_review_verdict(labels).join(
        labels.select("review_id", "title"), "review_id"
    )
    judged = rule_verdicts(current)
    per_source = judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("is_valid") == F.col("is_vacancy"), 1)).alias("n_agree"),
        F.count(F.when(F.col("is_valid") & F.col("is_vacancy"), 1)).alias("true_positive"),
        F.count(F.when(F.col("is_valid") & ~F.col("is_vacancy"), 1)).alias("false_positive"),
        F.count(F.when(~F.col("is_valid") & F.col("is_vacancy"), 1)).alias("false_negative"),
    )
    out = config.select("source").join(per_source, "source", "full")
    counts = ["n_links", "n_agree", "true_positive", "false_positive", "false_negative"]
    out = out.select("source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    tp, fp, fn = F.col("true_positive"), F.col("false_positive"), F.col("false_negative")
    return out.select(
        "source", "n_links", "n_agree", "false_positive", "false_negative",
        F.when(F.col("n_links") > 0, F.col("n_agree") / F.col("n_links")).alias("agreement"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def link_features(labels: DataFrame) -> DataFrame:
    """Text and rule features of a reviewed link, from its source, href and title only."""
    title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    href = F.lower(F.coalesce(F.col("href"), F.lit("")))
    judged = rule_verdicts(labels.select("review_id", "source", "href", "title", "is_vacancy"))
    words = F.filter(F.split(F.regexp_replace(title, r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")
    href_path = F.regexp_replace(href, r"^[a-z][a-z0-9+.\-]*://[^/]*", "")
    href_parts = F.filter(F.split(F.regexp_replace(href_path, r"[0-9]+", "0"), r"[/?#&=._\-]+"), lambda w: w != "")
    return judged.select(
        "review_id", "is_vacancy",
        F.concat(
            F.transform(words, lambda w: F.concat(F.lit("t:"), w)),
            F.transform(href_parts, lambda w: F.concat(F.lit("h:"), w)),
            F.array(F.concat(F.lit("s:"), F.coalesce(F.col("source"), F.lit("")))),
            F.array(F.concat(F.lit("r:"), F.coalesce(F.col("reason"), F.lit("valid")))),
            F.when(rules.has_url_evidence(F.col("href")), F.array(F.lit("u:detail"))).otherwise(F.array().cast("array<string>")),
            F.when(rules.has_role_evidence(F.col("title")), F.array(F.lit("t:role"))).otherwise(F.array().cast("array<string>")),
        ).alias("tokens"),
        (F.col("validity_score") / 100.0).alias("validity"),
    )


def vacancy_link_classifier(labels: DataFrame, holdout_mod: int = 5):
    """Train a logistic regression on reviewed links and predict the held-out ones.

    Rows with ``review_id % holdout_mod == 0`` are held out; training uses
    only the other decided rows.  Features are hashed tokens of the title,
    the href path and the source, plus the rule verdict on the link.
    Returns ``review_id, predicted, probability`` for every held-out
    decided row.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    decided = labels.filter(F.col("is_vacancy").isNotNull())
    feats = link_features(decided).withColumn("label", F.col("is_vacancy").cast("double"))
    held = (F.col("review_id") % holdout_mod) == 0
    train, test = feats.filter(~held), feats.filter(held)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16, binary=True),
        VectorAssembler(inputCols=["tf", "validity"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "review_id",
        (F.col("prediction") == 1.0).alias("predicted"),
        vector_to_array("probability")[1].cast("double").alias("probability"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names); the
# tests compare the review queries with it.
REVIEW_AGREEMENT_SQL = """
SELECT source, href,
       CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE is_vacancy) AS BIGINT) AS n_yes,
       CAST(count(*) FILTER (WHERE NOT is_vacancy) AS BIGINT) AS n_no,
       CAST(count(*) FILTER (WHERE is_vacancy IS NULL) AS BIGINT) AS n_undecided,
       count(*) FILTER (WHERE is_vacancy) > 0 AND count(*) FILTER (WHERE NOT is_vacancy) > 0 AS conflict
FROM review_labels
GROUP BY source, href
"""

LATEST_REVIEW_VERDICT_SQL = """
SELECT source, href, review_id, is_vacancy, reviewer, reviewed_at
FROM review_labels
WHERE is_vacancy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, href ORDER BY reviewed_at DESC, review_id DESC) = 1
"""
