"""Running counts with Structured Streaming.

Both jobs read files as they land in a folder, keep their aggregation state and read
progress in a checkpoint folder, and write the complete current result with
``foreachBatch`` (overwrite), so a restarted stream resumes from its last committed
batch and neither skips nor counts a file twice. No watermark is set: late posts and
responses landing out of time order must still count, so state is kept for every
key (per period label, per game, per response id); on a cluster, use the RocksDB
state store for the response-id state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemart.plans.feedback import feedback_bindings, sentiment_code
from tidemart.plans.reviews import BODY_SCHEMA, NO_REVIEWS, OK, response_status


#: Landed files are taken in batches of about so many bytes. Every batch reads and writes the state and the
#: result, so with a batch a file a stream of many small files would spend its time on that.
BATCH_BYTES = 256 << 20


def _landed(spark: SparkSession, landing: str, schema: StructType, max_files: int | None) -> DataFrame:
    """The files landing in a folder, as a stream; ``max_files`` sets the batches by number instead of size."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def _complete_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(agg: DataFrame, checkpoint: str, sink: str, once: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("complete").foreachBatch(_complete_to(sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def period_counts(posts: DataFrame) -> DataFrame:
    """Per period label: posts, negative posts and the latest collection time.

    Works on a batch or a streaming DataFrame of posts.
    """
    b = feedback_bindings(posts)
    neg = sentiment_code(posts, b["sentiment"]) == 1
    return posts.where(F.col(b["period"]).isNotNull()).groupBy(F.col(b["period"]).alias("period_name")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.when(neg, 1).otherwise(0)).cast("long").alias("negative_posts"),
        F.max("collected_at").alias("last_collected_at"),
    )


def start_period_counts(spark: SparkSession, landing: str, schema: StructType, state_dir: str,
                        once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Stream posts landing under ``landing`` into ``<state_dir>/result``."""
    posts = _landed(spark, landing, schema, max_files)
    return _run(period_counts(posts), f"{state_dir}/checkpoint", f"{state_dir}/result", once)


def _valid_responses(payloads: DataFrame) -> DataFrame:
    parsed = payloads.withColumn("_b", F.when(F.col("http_status") == 200, F.from_json("body", BODY_SCHEMA)))
    status = response_status(F.col("http_status"), F.col("body"), F.col("_b.reviews"))
    return parsed.withColumn("status", status).where(F.col("status").isin(OK, NO_REVIEWS))


def _distinct_by(df: DataFrame, keys: list[str], late_bound: str | None) -> DataFrame:
    """Drop repeated ``keys``. With ``late_bound`` (such as ``"7 days"``) repeats are
    only looked for within that much ``requested_at`` time, so the stream's dedupe
    state expires instead of growing with every id; without it, every id is kept.
    A batch DataFrame holds no state, so it is always made distinct exactly."""
    if late_bound is None or not df.isStreaming:
        return df.dropDuplicates(keys)
    return df.withWatermark("requested_at", late_bound).dropDuplicatesWithinWatermark(keys)


def response_counts(payloads: DataFrame, late_bound: str | None = None) -> DataFrame:
    """Per game over distinct valid responses: responses, review rows, latest landing."""
    valid = _distinct_by(_valid_responses(payloads), ["request_id"], late_bound)
    return valid.groupBy("appid").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.coalesce(F.size("_b.reviews"), F.lit(0)).cast("long")).alias("review_rows"),
        F.max("requested_at").alias("last_requested_at"),
    )


def distinct_review_counts(payloads: DataFrame, late_bound: str | None = None) -> DataFrame:
    """Per game: distinct non-NULL recommendation ids over the valid responses."""
    ids = _valid_responses(payloads).where(F.col("status") == OK).select(
        "appid", "requested_at", F.explode("_b.reviews.recommendationid").alias("recommendationid")
    ).where(F.col("recommendationid").isNotNull())
    return _distinct_by(ids, ["appid", "recommendationid"], late_bound).groupBy("appid").agg(
        F.count(F.lit(1)).alias("distinct_reviews")
    )


def start_review_counts(spark: SparkSession, landing: str, schema: StructType, state_dir: str,
                        once: bool = True, max_files: int | None = None,
                        late_bound: str | None = None) -> list[StreamingQuery]:
    """Two streams over the same landing folder: response counts and distinct reviews.

    ``late_bound`` bounds the dedupe state (see :func:`_distinct_by`); leave it unset
    when a repeat may land at any time later and must still count once."""
    def source():
        return _landed(spark, landing, schema, max_files)

    return [
        _run(response_counts(source(), late_bound), f"{state_dir}/responses_ck", f"{state_dir}/responses", once),
        _run(distinct_review_counts(source(), late_bound), f"{state_dir}/reviews_ck", f"{state_dir}/reviews", once),
    ]


def read_review_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Join the two stream results: one row per game with a valid response."""
    resp = spark.read.parquet(f"{state_dir}/responses")
    try:
        revs = spark.read.parquet(f"{state_dir}/reviews")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        revs = spark.createDataFrame([], "appid long, distinct_reviews long")
    out = resp.join(revs, "appid", "left")
    return out.select(
        "appid", "responses", "review_rows", F.coalesce("distinct_reviews", F.lit(0)).alias("distinct_reviews"),
        "last_requested_at",
    )
