"""Review ingest: landed review-API responses to one row per review.

Each landed row is one HTTP response (``request_id``, ``appid``, ``requested_at``,
``http_status``, ``body``); a response may land twice as identical rows. A usable
response has status 200 and a JSON-object body holding a ``reviews`` array whose
elements carry ``recommendationid``, ``review`` (text), ``voted_up``,
``timestamp_created`` (epoch seconds) and ``author`` {``reviewer_id``,
``playtime_forever``}. Bodies are parsed with a declared schema, never inferred.

Jobs here validate and quarantine responses, flatten reviews, keep the latest fetch of
each review, summarise per game (exactly and with sketches), and load incrementally
with durable progress so that a stopped run resumes without gaps or duplicates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemart.session import durable, work_dir
from tidemart.sources.tables import read_table, table_replace

REVIEW_SCHEMA = StructType([
    StructField("recommendationid", StringType()),
    StructField("review", StringType()),
    StructField("voted_up", BooleanType()),
    StructField("timestamp_created", LongType()),
    StructField("author", StructType([
        StructField("reviewer_id", StringType()),
        StructField("playtime_forever", LongType()),
    ])),
])

BODY_SCHEMA = StructType([
    StructField("success", LongType()),
    StructField("query_summary", StructType([StructField("num_reviews", LongType())])),
    StructField("reviews", ArrayType(REVIEW_SCHEMA)),
])

FLAT_COLUMNS = [
    "request_id", "review_pos", "appid", "recommendationid", "review_text", "voted_up", "playtime",
    "timestamp_created",
]

OK, NO_REVIEWS, HTTP_ERROR, INVALID_JSON = "ok", "no_reviews", "http_error", "invalid_json"


# ---------------------------------------------------------------------------
# Responses
# ---------------------------------------------------------------------------

def responses(payloads: DataFrame) -> DataFrame:
    """One row per request_id with the number of landed copies (copies are identical)."""
    return payloads.groupBy("request_id", "appid", "requested_at", "http_status", "body").agg(F.count(F.lit(1)).alias("copies"))


def response_status(http_status: Column, body: Column, reviews: Column) -> Column:
    """http_error, invalid_json (not a JSON object), no_reviews (absent, null or empty) or ok."""
    # Inside an object and a list, text after the body breaks one of the two.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    is_object = body.rlike(r"^\s*\{") & alone & whole
    return (
        F.when(http_status != 200, F.lit(HTTP_ERROR))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit(INVALID_JSON))
        .when(F.coalesce(F.size(reviews), F.lit(0)) <= 0, F.lit(NO_REVIEWS))
        .otherwise(F.lit(OK))
    )


def classified_responses(payloads: DataFrame) -> DataFrame:
    """Responses with their parsed ``reviews`` array, ``status`` and ``review_count``."""
    r = responses(payloads)
    parsed = F.when(F.col("http_status") == 200, F.from_json("body", BODY_SCHEMA))
    r = r.withColumn("_parsed", parsed).withColumn("reviews", F.col("_parsed.reviews")).drop("_parsed")
    status = response_status(F.col("http_status"), F.col("body"), F.col("reviews"))
    r = r.withColumn("status", status)
    return r.withColumn(
        "review_count", F.when(F.col("status") == OK, F.size("reviews")).otherwise(F.lit(0)).cast("long")
    )


def validation_report(classified: DataFrame) -> DataFrame:
    return classified.select("request_id", "appid", "requested_at", "status", "review_count", "copies")


def quarantine(classified: DataFrame) -> DataFrame:
    """Responses that are not usable, with the reason (their status) and the raw body."""
    return classified.where(F.col("status") != OK).select(
        "request_id", "appid", "requested_at", "http_status", F.col("status").alias("reason"), "body"
    )


def flatten_reviews(classified: DataFrame, extra: bool = False) -> DataFrame:
    """One row per review element of the usable responses.

    Absent fields give NULL, except playtime, which is 0 when the author, the field or
    its value is missing. With ``extra`` the response's ``requested_at`` and the
    reviewer id are kept as well.
    """
    ok = classified.where(F.col("status") == OK)
    exploded = ok.select(
        "request_id", "appid", "requested_at", F.posexplode("reviews").alias("review_pos", "e")
    )
    cols = [
        "request_id",
        F.col("review_pos").cast("int").alias("review_pos"),
        "appid",
        F.col("e.recommendationid").alias("recommendationid"),
        F.col("e.review").alias("review_text"),
        F.col("e.voted_up").alias("voted_up"),
        F.coalesce(F.col("e.author.playtime_forever"), F.lit(0)).cast("long").alias("playtime"),
        F.col("e.timestamp_created").alias("timestamp_created"),
    ]
    if extra:
        cols += ["requested_at", F.col("e.author.reviewer_id").alias("reviewer_id")]
    return exploded.select(*cols)


def dedupe_latest(flat: DataFrame) -> DataFrame:
    """One row per (appid, recommendationid): the copy from the latest fetch.

    Ties go to the larger request_id, then the smaller review_pos. ``max_by`` over a
    struct aggregates partially before the shuffle, so a review refetched many times
    or a very popular game never gathers its rows in one task.
    """
    keyed = flat.where(F.col("recommendationid").isNotNull())
    order = F.struct("requested_at", "request_id", (-F.col("review_pos")).alias("neg_pos"))
    row = F.struct("request_id", "requested_at", "review_text", "voted_up", "playtime", "timestamp_created")
    best = keyed.groupBy("appid", "recommendationid").agg(F.max_by(row, order).alias("_r"))
    return best.select(
        "appid", "recommendationid", "_r.request_id", "_r.requested_at", "_r.review_text", "_r.voted_up",
        "_r.playtime", "_r.timestamp_created",
    )


def app_review_summary(latest: DataFrame) -> DataFrame:
    """Per game: reviews, share voted up (of those with a vote), median playtime
    (interpolated) and empty texts. The median's buffer holds one count per distinct
    playtime of the game, and is merged from partial aggregates."""
    return latest.groupBy("appid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.try_divide(
            F.sum(F.when(F.col("voted_up"), 1).otherwise(0)).cast("double"), F.count("voted_up")
        ).alias("voted_up_share"),
        F.percentile(F.col("playtime").cast("double"), F.lit(0.5)).alias("median_playtime"),
        F.sum(F.when(F.col("review_text") == "", 1).otherwise(0)).cast("long").alias("empty_texts"),
    )


def reviewer_count_approx(flat_extra: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct reviewers per game with an HLL sketch (about 0.8% relative
    error at ``lg_k`` 14; small counts are held as exact coupons). Sketches merge from
    partial aggregates, so a popular game costs no more memory than a small one."""
    kept = flat_extra.where(F.col("reviewer_id").isNotNull())
    return kept.groupBy("appid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", lg_k)).cast("long").alias("reviewers_est")
    )


def playtime_quantiles_approx(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of playtime per game; each is an observed playtime whose
    rank is within ``n / accuracy`` of the exact one."""
    q = F.percentile_approx("playtime", [0.25, 0.5, 0.75], accuracy)
    return latest.groupBy("appid").agg(q.alias("_q")).select(
        "appid", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


# ---------------------------------------------------------------------------
# Whole ingest, and the incremental load
# ---------------------------------------------------------------------------

def ingest_reviews(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Validate, quarantine and flatten; write ``reviews_flat``, ``quarantine`` and
    ``response_report`` under ``out_dir`` (replacing earlier runs) and return the
    written flat table. The classified responses are checkpointed once so the three
    outputs share one parse."""
    classified = durable(classified_responses(payloads))
    invalid = F.col("reason").isin(HTTP_ERROR, INVALID_JSON)
    table_replace(quarantine(classified).where(invalid), f"{out_dir}/quarantine")
    table_replace(validation_report(classified), f"{out_dir}/response_report")
    return table_replace(flatten_reviews(classified), f"{out_dir}/reviews_flat")


def completed_batches(spark: SparkSession, state_dir: str) -> list[str]:
    """Batch ids whose load was recorded as complete, in order."""
    path = f"{state_dir}/progress"
    try:
        rows = spark.read.parquet(path).select("batch_id").distinct().collect()
    except Exception as err:  # no progress written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise
    return sorted(r[0] for r in rows)


def load_review_batch(batch: DataFrame, batch_id: str, state_dir: str) -> int:
    """Add one batch of landed responses to the flat review table, idempotently.

    Responses already loaded by another batch (same request_id) add nothing, in
    whichever order the batches come. The
    batch's rows and its request ledger are written to partitions named after the
    batch with overwrite, so rerunning a batch after a stop replaces its own partial
    output instead of duplicating it; progress is recorded only after both writes.
    Returns the number of review rows the batch added.
    """
    spark = batch.sparkSession
    ledger_path, table_path = f"{state_dir}/ledger", f"{state_dir}/reviews_flat"
    others = [b for b in completed_batches(spark, state_dir) if b != batch_id]
    classified = classified_responses(batch)
    if others:
        seen = spark.read.schema("request_id long, status string, batch_id string").parquet(ledger_path).where(
            F.col("batch_id").isin(*others)
        ).select("request_id")
        classified = classified.join(seen, "request_id", "left_anti")
    classified = durable(classified)
    classified.select("request_id", "status").write.mode("overwrite").parquet(f"{ledger_path}/batch_id={batch_id}")
    flat = flatten_reviews(classified)
    flat.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    added = spark.read.parquet(f"{table_path}/batch_id={batch_id}").count()
    spark.createDataFrame([(batch_id, added)], "batch_id string, rows long").write.mode("append").parquet(
        f"{state_dir}/progress"
    )
    return added


def read_loaded_reviews(spark: SparkSession, state_dir: str) -> DataFrame:
    """The flat review table as loaded by completed batches."""
    done = completed_batches(spark, state_dir)
    flat_schema = StructType([
        StructField("request_id", LongType()), StructField("review_pos", IntegerType()),
        StructField("appid", LongType()), StructField("recommendationid", StringType()),
        StructField("review_text", StringType()), StructField("voted_up", BooleanType()),
        StructField("playtime", LongType()), StructField("timestamp_created", LongType()),
    ])
    if not done:
        return spark.createDataFrame([], flat_schema)
    # Batch ids are text: read as numbers, 01 and 1 would be one.
    named = StructType([*flat_schema, StructField("batch_id", StringType())])
    table = spark.read.schema(named).parquet(f"{state_dir}/reviews_flat")
    return table.where(F.col("batch_id").isin(*done)).select(*FLAT_COLUMNS)


# ---------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_payloads")


def out_dir_for(spark: SparkSession, data_dir: str, job: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, job, tag)


def review_flatten_query(spark, d):
    return flatten_reviews(classified_responses(_payloads(spark, d)))


def review_payload_validation_query(spark, d):
    """Status of every response; the unusable ones are also written to a quarantine table."""
    classified = durable(classified_responses(_payloads(spark, d)))
    table_replace(quarantine(classified), f"{out_dir_for(spark, d, 'review_validation')}/quarantine")
    return validation_report(classified)


def review_ingest_query(spark, d):
    return ingest_reviews(_payloads(spark, d), out_dir_for(spark, d, "review_ingest"))


def review_dedupe_latest_query(spark, d):
    return dedupe_latest(flatten_reviews(classified_responses(_payloads(spark, d)), extra=True))


def review_approval_history(latest: DataFrame) -> DataFrame:
    """Per game and month (UTC) of writing: reviews, share voted up, and that share to date."""
    month = F.trunc(F.to_date(F.from_unixtime("timestamp_created", "yyyy-MM-dd")), "month")
    months = latest.where("timestamp_created IS NOT NULL").groupBy("appid", month.alias("month")).agg(
        F.count("*").alias("reviews"), F.count_if("voted_up").alias("up"), F.count("voted_up").alias("votes")
    )
    to_date = Window.partitionBy("appid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "appid", "month", "reviews", F.try_divide("up", "votes").alias("voted_up_share"),
        F.try_divide(F.sum("up").over(to_date), F.sum("votes").over(to_date)).alias("share_to_date"),
    )


def review_approval_history_query(spark, d):
    return review_approval_history(review_dedupe_latest_query(spark, d))


def app_review_summary_query(spark, d):
    return app_review_summary(review_dedupe_latest_query(spark, d))


def reviewer_count_approx_query(spark, d):
    return reviewer_count_approx(flatten_reviews(classified_responses(_payloads(spark, d)), extra=True))


def playtime_quantiles_approx_query(spark, d):
    return playtime_quantiles_approx(review_dedupe_latest_query(spark, d))


# ---------------------------------------------------------------------------
# The same results in plain SQL over review_payloads (DuckDB dialect).
# ---------------------------------------------------------------------------

REVIEW_CTES_SQL = """
WITH r AS (
  SELECT request_id, any_value(appid) AS appid, any_value(requested_at) AS requested_at,
         any_value(http_status) AS http_status, any_value(body) AS body, count(*) AS copies
  FROM review_payloads GROUP BY request_id),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM r),
j AS (
  SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS is_object,
         CASE WHEN http_status = 200 AND json_type(jb) = 'OBJECT' THEN json_extract(jb, '$.reviews') END AS rv
  FROM v),
c AS (
  SELECT *,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT is_object THEN 'invalid_json'
              WHEN rv IS NULL OR json_type(rv) <> 'ARRAY' OR json_array_length(rv) = 0 THEN 'no_reviews'
              ELSE 'ok' END AS status
  FROM j),
e AS (
  SELECT request_id, appid, requested_at, unnest(range(CAST(json_array_length(rv) AS BIGINT))) AS i, rv
  FROM c WHERE status = 'ok'),
flat AS (
  SELECT request_id, CAST(i AS INTEGER) AS review_pos, appid,
         json_extract_string(rv, '$[' || i || '].recommendationid') AS recommendationid,
         json_extract_string(rv, '$[' || i || '].review') AS review_text,
         CAST(json_extract(rv, '$[' || i || '].voted_up') AS BOOLEAN) AS voted_up,
         coalesce(CAST(json_extract(rv, '$[' || i || '].author.playtime_forever') AS BIGINT), 0) AS playtime,
         CAST(json_extract(rv, '$[' || i || '].timestamp_created') AS BIGINT) AS timestamp_created,
         requested_at
  FROM e),
latest AS (
  SELECT appid, recommendationid,
         arg_max(request_id, (requested_at, request_id, -review_pos)) AS request_id,
         max(requested_at) AS requested_at,
         arg_max(review_text, (requested_at, request_id, -review_pos)) AS review_text,
         arg_max(voted_up, (requested_at, request_id, -review_pos)) AS voted_up,
         arg_max(playtime, (requested_at, request_id, -review_pos)) AS playtime,
         arg_max(timestamp_created, (requested_at, request_id, -review_pos)) AS timestamp_created
  FROM flat WHERE recommendationid IS NOT NULL GROUP BY appid, recommendationid)
"""

REVIEW_FLATTEN_SQL = REVIEW_CTES_SQL + (
    "SELECT request_id, review_pos, appid, recommendationid, review_text, voted_up, playtime, timestamp_created "
    "FROM flat"
)
REVIEW_INGEST_SQL = REVIEW_FLATTEN_SQL
REVIEW_PAYLOAD_VALIDATION_SQL = REVIEW_CTES_SQL + """
SELECT request_id, appid, requested_at, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(rv) ELSE 0 END AS BIGINT) AS review_count, copies
FROM c"""
REVIEW_DEDUPE_LATEST_SQL = REVIEW_CTES_SQL + (
    "SELECT appid, recommendationid, request_id, requested_at, review_text, voted_up, playtime, timestamp_created "
    "FROM latest"
)
APP_REVIEW_SUMMARY_SQL = REVIEW_CTES_SQL + """
SELECT appid, count(*) AS reviews,
       CAST(count(*) FILTER (WHERE voted_up) AS DOUBLE) / nullif(count(voted_up), 0) AS voted_up_share,
       quantile_cont(CAST(playtime AS DOUBLE), 0.5) AS median_playtime,
       CAST(count(*) FILTER (WHERE review_text = '') AS BIGINT) AS empty_texts
FROM latest GROUP BY appid"""
