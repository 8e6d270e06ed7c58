"""Operators over the job store: audits, profiles, publishing, cleanup.

All of them are scans with projections and hash aggregations; joins are on
the store's unique ``job_id``.  Where one side is a per-job aggregate of
requests, it is reduced before the join, so repeated requests never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions import keys, rules, vocab
from jobsieve.functions.scores import relevance_score
from jobsieve.functions.text import lower_stripped, normalize_title, utc, utc_text
from jobsieve.operators.classify import classify
from jobsieve.plans.store import STORE_COLUMNS
from jobsieve.sources.landing import lag_seconds


def title_normalize(store: DataFrame) -> DataFrame:
    n = normalize_title(F.col("title"))
    return store.select(
        "job_id", "title", n.alias("normalized_title"),
        F.coalesce(n != F.col("title"), F.lit(False)).alias("changed"),
    )


def store_title_drift(store: DataFrame) -> DataFrame:
    """Jobs whose title changes under normalisation, with the job_id it would get."""
    drift = (
        store.select("job_id", "source", "company", normalize_title(F.col("title")).alias("normalized_title"), "title")
        .filter(F.col("normalized_title") != F.col("title"))
        .withColumn("new_job_id", keys.job_id(F.col("source"), F.col("normalized_title"), F.col("company")))
    )
    taken = store.select(F.col("job_id").alias("_other_id"))
    # job_id is unique in the store, so the left join matches at most one row.
    joined = drift.join(taken, drift["new_job_id"] == taken["_other_id"], "left")
    return joined.select(
        "job_id", "normalized_title", "new_job_id",
        F.coalesce(F.col("_other_id").isNotNull() & (F.col("_other_id") != F.col("job_id")), F.lit(False))
        .alias("new_job_taken"),
    )


def store_key_audit(store: DataFrame) -> DataFrame:
    expected_id = keys.job_id(F.col("source"), F.col("title"), F.col("company"))
    expected_hash = keys.job_hash(F.col("title"), F.col("company"), F.col("url"))
    audited = store.select(
        "job_id",
        expected_id.alias("expected_job_id"),
        expected_hash.alias("expected_hash"),
        F.coalesce(F.col("job_id") == expected_id, F.lit(False)).alias("job_id_ok"),
        F.coalesce(F.col("hash") == expected_hash, F.lit(False)).alias("hash_ok"),
    )
    return audited.filter(~F.col("job_id_ok") | ~F.col("hash_ok"))


def cross_source_duplicates(store: DataFrame) -> DataFrame:
    """Adverts with equal title and company stored under two or more sources.

    Partial aggregation first reduces each (title, company, source) to one
    row, so a title repeated millions of times costs one row per source.
    """
    per_source = store.groupBy("title", "company", "source").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_source.groupBy("title", "company").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count("source").cast("bigint").alias("n_sources"),
        F.array_sort(F.collect_list("source")).alias("sources"),
    )
    return grouped.filter(F.col("n_sources") >= 2)


def store_count(store: DataFrame) -> DataFrame:
    return store.agg(F.count(F.lit(1)).cast("bigint").alias("n_jobs"))


def store_source_profile(store: DataFrame) -> DataFrame:
    return store.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
        F.count(F.when(F.col("published") == 1, 1)).cast("bigint").alias("n_published"),
        F.min("score").cast("int").alias("min_score"),
        F.max("score").cast("int").alias("max_score"),
        F.avg("score").cast("double").alias("avg_score"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def publish_backlog_by_source(store: DataFrame) -> DataFrame:
    return store.filter(F.col("published") == 0).groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_waiting"),
        F.min("created_at").alias("oldest_created"),
        F.max("score").cast("int").alias("best_score"),
    )


def publish_queue(store: DataFrame, n: int = 20) -> DataFrame:
    """The next ``n`` unpublished jobs, best score first (a top-k: TakeOrderedAndProject)."""
    order = [F.col("score").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("job_id").asc()]
    top = store.filter(F.col("published") == 0).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("queue_pos"),
        "job_id", "title", "company", "location", "description", "url", "source", "score", "created_at",
    )


def _marks_per_job(marks: DataFrame) -> DataFrame:
    once = marks.dropDuplicates(["mark_id"]).filter(F.col("job_id").isNotNull())
    return once.groupBy("job_id").agg(
        F.max("marked_at").alias("_last_mark"), F.min("marked_at").alias("_first_mark")
    )


def apply_publish_marks(store: DataFrame, marks: DataFrame) -> DataFrame:
    """Store rows with marked jobs set published and stamped with their latest mark."""
    per_job = _marks_per_job(marks).select("job_id", "_last_mark")
    joined = store.join(per_job, "job_id", "left")
    marked = F.col("_last_mark").isNotNull()
    return joined.select(
        *[
            F.when(marked, F.lit(1)).otherwise(F.col("published")).cast("int").alias("published")
            if c == "published"
            else F.when(marked, F.col("_last_mark")).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in STORE_COLUMNS
        ]
    )


def unknown_publish_marks(marks: DataFrame, store: DataFrame) -> DataFrame:
    once = marks.dropDuplicates(["mark_id"])
    unknown = once.join(store.select("job_id"), "job_id", "left_anti")
    return unknown.select(
        "mark_id", "job_id", "marked_at",
        F.when(F.col("job_id").isNull(), "null_job").otherwise("unknown_job").alias("problem"),
    )


def publish_latency_by_source(store: DataFrame, marks: DataFrame) -> DataFrame:
    per_job = _marks_per_job(marks).select("job_id", "_first_mark")
    waits = store.join(per_job, "job_id").select(
        "source",
        ((F.unix_micros("_first_mark") - F.unix_micros("created_at")) / 1_000_000).alias("wait"),
        lag_seconds(F.col("_first_mark"), F.col("created_at")).alias("wait_whole"),
    )
    return waits.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_marked"),
        F.avg("wait").cast("double").alias("avg_wait_s"),
        F.max("wait_whole").cast("bigint").alias("max_wait_s"),
    )


def store_export(store: DataFrame) -> DataFrame:
    """The public export: eight columns, best score first, then newest."""
    return store.select(
        "title", "company", "location", "description", "url", "source", "score",
        utc_text(F.col("created_at")).alias("created_at"),
        F.col("created_at").alias("_created_ts"),
    ).orderBy(F.col("score").desc_nulls_last(), F.col("_created_ts").desc_nulls_last()).drop("_created_ts")


def classify_store(store: DataFrame) -> DataFrame:
    """Today's verdict on every stored job (stored title, no re-normalising)."""
    return classify(store)


def purge_preview(store: DataFrame) -> DataFrame:
    """Stored jobs today's rules would delete, with the reason."""
    return classify_store(store).filter(~F.col("is_valid")).select(
        "job_id", "title", "source", "url", "reason", "validity_score"
    )


def store_flags(store: DataFrame) -> DataFrame:
    """Every rule flag for every stored job, from its stored title/description/url."""
    tl = lower_stripped(F.col("title"))
    dl = lower_stripped(F.col("description"))
    return store.select(
        "job_id",
        rules.is_template(tl).alias("is_template"),
        rules.is_filter_chip(F.col("title")).alias("is_filter_chip"),
        rules.is_category(F.col("title")).alias("is_category"),
        rules.is_location_filter(F.col("title")).alias("is_location_filter"),
        rules.is_organization(F.col("title")).alias("is_organization"),
        (rules.is_procurement(tl) | rules.is_procurement(dl)).alias("is_procurement"),
        (rules.is_institutional(tl) | rules.is_institutional(dl)).alias("is_institutional"),
        rules.has_role_evidence(F.col("title")).alias("role_evidence"),
        rules.has_url_evidence(F.col("url")).alias("url_evidence"),
    )


def rescore_store(store: DataFrame) -> DataFrame:
    return store.select(
        "job_id",
        relevance_score(F.col("title"), F.col("source"), F.col("url")).alias("score"),
        F.col("score").alias("stored_score"),
    )


def score_drift_by_source(store: DataFrame) -> DataFrame:
    """Per source, how far today's relevance scores lie from the stored ones: jobs, changed jobs, mean change.

    A row without a stored score counts as changed, with no amount.
    """
    change = relevance_score(F.col("title"), F.col("source"), F.col("url")) - F.col("score")
    return store.select("source", change.alias("change")).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count(F.when(~F.col("change").eqNullSafe(F.lit(0)), 1)).alias("n_changed"),
        F.avg(F.coalesce("change", F.lit(0))).alias("mean_change"),
    )


def role_demand_by_month(store: DataFrame) -> DataFrame:
    """New adverts per month (UTC) and job role, beside those of the month before.

    Rows with equal title and company are one advert, dated by the first of
    them.  An advert counts for every role that its title names.
    """
    adverts = store.groupBy("title", "company").agg(F.min("created_at").alias("created_at")).filter("created_at is not null")
    month = F.trunc(utc(F.col("created_at")).cast("date"), "month")
    named = adverts.select(month.alias("month"), F.explode(rules.named_roles(F.col("title"))).alias("role"))
    counts = named.groupBy("month", "role").agg(F.count(F.lit(1)).alias("n_adverts"))
    by_month = Window.partitionBy("role").orderBy("month")  # one row for each month of a role
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    previous = F.when(follows, F.lag("n_adverts").over(by_month)).otherwise(F.lit(0).cast("bigint"))
    return counts.select("month", "role", "n_adverts", previous.alias("n_previous"))


# Reference SQL (DuckDB dialect, tables as views under their names) that
# states what each store query returns; the tests compare the queries with it.
STORE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_jobs FROM job_store"

STORE_SOURCE_PROFILE_SQL = """
SELECT source,
       CAST(count(*) AS BIGINT) AS n_jobs,
       CAST(count(*) FILTER (WHERE published = 1) AS BIGINT) AS n_published,
       CAST(min(score) AS INTEGER) AS min_score,
       CAST(max(score) AS INTEGER) AS max_score,
       CAST(avg(score) AS DOUBLE) AS avg_score,
       min(created_at) AS first_created,
       max(created_at) AS last_created
FROM job_store
GROUP BY source
"""

PUBLISH_BACKLOG_BY_SOURCE_SQL = """
SELECT source,
       CAST(count(*) AS BIGINT) AS n_waiting,
       min(created_at) AS oldest_created,
       CAST(max(score) AS INTEGER) AS best_score
FROM job_store
WHERE published = 0
GROUP BY source
"""

PUBLISH_QUEUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, created_at DESC NULLS LAST, job_id) AS INTEGER)
           AS queue_pos,
       job_id, title, company, location, description, url, source, score, created_at
FROM job_store
WHERE published = 0
ORDER BY score DESC NULLS LAST, created_at DESC NULLS LAST, job_id
LIMIT 20
"""

CROSS_SOURCE_DUPLICATES_SQL = """
SELECT title, company,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source) AS BIGINT) AS n_sources,
       list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)) AS sources
FROM job_store
GROUP BY title, company
HAVING count(DISTINCT source) >= 2
"""

TITLE_NORMALIZE_SQL = r"""
SELECT job_id, title, normalized_title, coalesce(normalized_title <> title, false) AS changed
FROM (
  SELECT job_id, title,
         translate(
           regexp_replace(
             regexp_replace(title, '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+', ' ', 'g'),
             '^ +| +$', '', 'g'),
           '|•–—', '----') AS normalized_title
  FROM job_store
)
"""

STORE_KEY_AUDIT_SQL = """
SELECT job_id, expected_job_id, expected_hash,
       coalesce(job_id = expected_job_id, false) AS job_id_ok,
       coalesce(hash = expected_hash, false) AS hash_ok
FROM (
  SELECT job_id, hash,
         coalesce(source, '') || '_' ||
           substr(sha1(coalesce(source, '') || coalesce(title, '') || coalesce(company, '')), 1, 12)
           AS expected_job_id,
         sha256(coalesce(title, '') || coalesce(company, '') || coalesce(url, '')) AS expected_hash
  FROM job_store
)
WHERE NOT (coalesce(job_id = expected_job_id, false) AND coalesce(hash = expected_hash, false))
"""

UNKNOWN_PUBLISH_MARKS_SQL = """
SELECT DISTINCT m.mark_id, m.job_id, m.marked_at,
       CASE WHEN m.job_id IS NULL THEN 'null_job' ELSE 'unknown_job' END AS problem
FROM publish_marks m
WHERE m.job_id IS NULL OR m.job_id NOT IN (SELECT job_id FROM job_store)
"""

PUBLISH_LATENCY_BY_SOURCE_SQL = """
WITH first_mark AS (
  SELECT job_id, min(marked_at) AS first_mark FROM publish_marks WHERE job_id IS NOT NULL GROUP BY job_id
), waits AS (
  SELECT s.source, (epoch_us(f.first_mark) - epoch_us(s.created_at)) AS wait_us
  FROM job_store s JOIN first_mark f ON s.job_id = f.job_id
)
SELECT source,
       CAST(count(*) AS BIGINT) AS n_marked,
       CAST(avg(wait_us / 1000000.0) AS DOUBLE) AS avg_wait_s,
       CAST(max(trunc(wait_us / 1000000.0)) AS BIGINT) AS max_wait_s
FROM waits
GROUP BY source
"""

STORE_EXPORT_SQL = """
SELECT title, company, location, description, url, source, score,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM job_store
ORDER BY score DESC NULLS LAST, job_store.created_at DESC NULLS LAST
"""

APPLY_PUBLISH_MARKS_SQL = """
WITH m AS (
  SELECT job_id, max(marked_at) AS last_mark FROM publish_marks WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT s.job_id, s.title, s.company, s.location, s.description, s.url, s.source, s.score, s.hash,
       CAST(CASE WHEN m.job_id IS NOT NULL THEN 1 ELSE s.published END AS INTEGER) AS published,
       s.created_at,
       CASE WHEN m.job_id IS NOT NULL THEN m.last_mark ELSE s.updated_at END AS updated_at
FROM job_store s LEFT JOIN m ON s.job_id = m.job_id
"""

STORE_TITLE_DRIFT_SQL = r"""
WITH n AS (
  SELECT job_id, source, company, title,
         translate(
           regexp_replace(
             regexp_replace(title, '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+', ' ', 'g'),
             '^ +| +$', '', 'g'),
           '|•–—', '----') AS normalized_title
  FROM job_store
), d AS (
  SELECT job_id, normalized_title,
         coalesce(source, '') || '_' ||
           substr(sha1(coalesce(source, '') || coalesce(normalized_title, '') || coalesce(company, '')), 1, 12)
           AS new_job_id
  FROM n
  WHERE normalized_title <> title
)
SELECT d.job_id, d.normalized_title, d.new_job_id,
       EXISTS (SELECT 1 FROM job_store s WHERE s.job_id = d.new_job_id AND s.job_id <> d.job_id) AS new_job_taken
FROM d
"""

IS_TEMPLATE_SQL = r"""
SELECT job_id,
       contains(t, '{{') OR contains(t, '}}') OR starts_with(t, 'v-') OR contains(t, ' v-')
         OR contains(t, 'ng-') OR contains(t, 'javascript') AS is_template
FROM (
  SELECT job_id,
         lower(regexp_replace(coalesce(title, ''),
               '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g')) AS t
  FROM job_store
)
"""

IS_FILTER_CHIP_SQL = r"""
SELECT job_id,
       coalesce(lower(regexp_replace(title,
                '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'))
                IN ('duty stations', 'organizations', 'closing soon',
                    'recrutamento e selecção', 'recrutamento e seleção'), false) AS is_filter_chip
FROM job_store
"""

RELEVANCE_SCORE_SQL = """
SELECT job_id,
       CAST(
         (CASE WHEN length(t) > 30 THEN 20 WHEN length(t) > 15 THEN 10 ELSE 0 END)
         + (CASE WHEN list_bool_or(list_transform(
                ['engenheiro', 'developer', 'it', 'gestor', 'formador', 'eletricista', 'manager',
                 'analista', 'financeiro', 'procurement', 'electric', 'tecnico'], lambda k: contains(t, k)))
                THEN 25 ELSE 0 END)
         + (CASE WHEN list_bool_or(list_transform(
                ['energia_costa', 'telecom_vita', 'banco_aurora', 'banco_horizonte', 'onu_vagas', 'ajuda_feed'],
                lambda k: contains(s, k)))
                THEN 30 ELSE 0 END)
         - (CASE WHEN list_bool_or(list_transform(
                ['cookie', 'política', 'privacidade', 'subscribe', 'login', 'register', 'faq'], lambda k: contains(t, k)))
                THEN 100 ELSE 0 END)
         - (CASE WHEN length(t) < 10 THEN 50 ELSE 0 END)
         + (CASE WHEN contains(u, 'http') THEN 5 ELSE 0 END)
       AS INTEGER) AS score,
       stored_score
FROM (
  SELECT job_id, score AS stored_score,
         lower(coalesce(title, '')) AS t, lower(coalesce(source, '')) AS s, lower(coalesce(url, '')) AS u
  FROM job_store
)
"""

ROLE_DEMAND_BY_MONTH_SQL = rf"""
WITH adverts AS (  -- every character that belongs to no word stands between bars
    SELECT regexp_replace(' ' || lower(title) || ' ', '([^\p{{L}}\p{{N}}_])', '|\1|', 'g') AS title,
           CAST(date_trunc('month', min(created_at) AT TIME ZONE 'UTC') AS DATE) AS month
    FROM job_store GROUP BY job_store.title, company
), roles AS (
    SELECT DISTINCT unnest({vocab.JOB_ROLE_KEYWORDS}) AS role
), endings AS (
    SELECT role, '|' || replace(role, ' ', '| |') || unnest(['', 's', 'es']) || '|' AS word FROM roles
), counts AS (
    SELECT month, role, count(*) AS n_adverts
    FROM (SELECT DISTINCT a.rowno, month, role FROM (SELECT *, row_number() OVER () AS rowno FROM adverts) a, endings WHERE contains(a.title, word))
    GROUP BY month, role
)
SELECT c.month, c.role, c.n_adverts, coalesce(p.n_adverts, 0) AS n_previous
FROM counts c LEFT JOIN counts p ON p.role = c.role AND p.month = c.month - INTERVAL 1 MONTH
"""
