"""Migration of the job store to today's title, key and score rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions import keys
from jobsieve.functions.scores import relevance_score
from jobsieve.functions.text import normalize_title
from jobsieve.operators.insert import greedy_insert
from jobsieve.plans.session import materialize
from jobsieve.plans.store import STORE_COLUMNS


def _with_shared_keys(renewed: DataFrame) -> DataFrame:
    """Rows that have a stored id, a new id or a new hash in common with another row.

    Keys are counted by a short hash of them.  Two keys with equal hashes only
    let a few more rows through, since all rows with the same key have the
    same hash.
    """
    keyed = F.array_distinct(F.array(*(F.xxhash64(c) for c in ("job_id", "new_job_id", "new_hash"))))
    counts = renewed.select(F.explode(keyed).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shared = counts.filter("n > 1").select("key").cache()
    shared.count()  # so that the planner knows the size when it chooses the join

    def is_shared(key: str) -> Column:
        return shared.filter(F.col("key") == F.xxhash64(F.col(key).outer())).exists()

    rows = renewed.select("job_id", "created_at", "new_job_id", "new_hash")
    found = materialize(rows.filter(is_shared("job_id") | is_shared("new_job_id") | is_shared("new_hash")))
    shared.unpersist()
    return found


def migrate_store(store: DataFrame) -> DataFrame:
    """Every stored row with its new title, keys and score, and whether it stays.

    New keys can make rows equal that were different.  Rows are taken by
    ``created_at``, then ``job_id``; one stays unless an earlier row that stays
    has its new ``job_id`` or its new ``hash``.  A row that shares no key with
    another stays in any case, so only the others are walked.
    """
    title = normalize_title(F.col("title"))
    renewed = materialize(store.withColumns({
        "new_title": title,
        "new_job_id": keys.job_id(F.col("source"), title, F.col("company")),
        "new_hash": keys.job_hash(title, F.col("company"), F.col("url")),
        "new_score": relevance_score(title, F.col("source"), F.col("url")).cast("int"),
    }))
    walked = _with_shared_keys(renewed).select(
        F.struct("created_at", F.col("job_id").alias("old_id")).alias("rank"),
        F.col("new_job_id").alias("job_id"), F.col("new_hash").alias("hash"), F.lit("").alias("title"), F.lit("").alias("url"),
    )
    none = walked.select("job_id", "hash").limit(0)
    stays = greedy_insert(walked, none).select(F.col("rank.old_id").alias("job_id"), (F.col("outcome") == "inserted").alias("kept")).cache()
    stays.count()  # as above: whole rows are only shuffled if very many were walked
    return renewed.filter("job_id is not null").join(stays, "job_id", "left").withColumn("kept", F.coalesce("kept", F.lit(True)))


def migrated_rows(migrated: DataFrame, now=None) -> DataFrame:
    """The rows of the rewritten store: those that stay, with their new values, and ``updated_at`` where these changed something."""
    new = {"job_id": "new_job_id", "hash": "new_hash", "title": "new_title", "score": "new_score"}
    changed = F.lit(False)
    for old, column in new.items():
        changed = changed | ~F.col(old).eqNullSafe(F.col(column))
    time = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    values = {old: F.col(column) for old, column in new.items()} | {"updated_at": F.when(changed, time).otherwise(F.col("updated_at"))}
    return migrated.filter("kept").select(*(values.get(c, F.col(c)).alias(c) for c in STORE_COLUMNS))
