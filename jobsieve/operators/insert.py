"""Insert-or-ignore on two unique keys, as parallel greedy rounds.

Candidates are walked in rank order; one is inserted iff neither its
``job_id`` nor its ``hash`` belongs to a stored row or to an earlier
inserted candidate.  The walk is the greedy maximal independent set of the
graph whose edges join candidates sharing a key, which parallelises by
rounds: a candidate that ranks first among the undecided ones on both of its
keys is certainly inserted, and every undecided candidate sharing a key with
it is certainly a duplicate (Blelloch, Fineman and Shun, SPAA 2012).  Each
round is two partial aggregations, joined by rank, and two anti joins with the
round's winners; the number of rounds is the longest chain of conflicts, in practice a handful.

Of the candidates with the same two keys only the first can be inserted, so
an aggregate with a map-side step drops all others before any join: many
copies of one advert cost no more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.plans.session import materialize, maybe_broadcast


KEYS = ("job_id", "hash")


def _stored_keys(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Keys of the candidates that the store has: ``kind`` (the key's column) and ``key``.

    The store is filtered by the candidates' keys, broadcast when their
    count is small enough, so the (large) store is scanned once and never
    shuffled for the common case of a small run.
    """
    def keys(rows: DataFrame) -> DataFrame:
        each = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("key")) for k in KEYS))
        return rows.select(F.inline(each)).where("key is not null")

    wanted = materialize(keys(candidates).distinct())
    return materialize(keys(store).join(maybe_broadcast(wanted), ["kind", "key"], "left_semi"))


def greedy_insert(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``outcome`` ('inserted' / 'duplicate') to every candidate.

    ``candidates`` needs ``rank`` (unique, orderable; smaller ranks first),
    ``job_id``, ``hash``, ``title`` and ``url``.
    """
    cand = materialize(candidates)
    eligible = cand.filter(F.col("title").isNotNull() & F.col("url").isNotNull())
    eligible = materialize(eligible.groupBy("job_id", "hash").agg(F.min("rank").alias("rank")))
    stored = _stored_keys(eligible, store)
    for key in KEYS:
        taken = stored.filter(F.col("kind") == key).select(F.col("key").alias(key))
        eligible = eligible.join(taken, key, "left_anti")
    undecided = materialize(eligible.select("rank", "job_id", "hash"))
    winners = None
    while not undecided.isEmpty():
        # Ranks are unique, so the first of a job_id and the first of a hash meet by
        # rank: a key with very many candidates is one row on each side.
        by_id = undecided.groupBy("job_id").agg(F.min("rank").alias("rank"))
        by_hash = undecided.groupBy("hash").agg(F.min("rank").alias("rank"))
        round_winners = materialize(by_id.join(by_hash, "rank").select("rank", "job_id", "hash"))
        if winners is None:
            winners = round_winners
        else:
            # A union adds up the partitions of both sides; without narrowing, the
            # winners would gain a shuffle's worth of (mostly tiny) partitions per round.
            cores = cand.sparkSession.sparkContext.defaultParallelism
            winners = materialize(winners.unionByName(round_winners).coalesce(cores))
        undecided = materialize(
            undecided.join(round_winners.select("job_id"), "job_id", "left_anti")
            .join(round_winners.select("hash"), "hash", "left_anti")
        )
    inserted = (
        winners.select("rank", F.lit("inserted").alias("outcome"))
        if winners is not None
        else cand.select("rank", F.lit("inserted").alias("outcome")).limit(0)
    )
    return cand.join(inserted, "rank", "left").withColumn(
        "outcome", F.coalesce(F.col("outcome"), F.lit("duplicate"))
    )
