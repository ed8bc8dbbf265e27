"""Community-feedback mart and its sentiment reports.

The input is an export of collected community posts, one row per post, whose
columns are found by keyword in their names (exports differ in headers). The job

1. binds the period, region, source, type, sentiment, title and url columns;
2. numbers posts by export order (``row_no``) with a dense position ``p``;
3. writes five dimensions (``d_period``, ``d_region``, ``d_source``, ``d_type`` with
   dense ids in code-point order, and the fixed ``d_sentiment``), the post table
   ``raw_post`` (``post_id = p + 3000``) and the fact table ``fact_user_feedback``
   (``feedback_id = p + 1`` plus the five dimension ids);
4. serves share-of-period summaries and the report tables the charts draw, where
   periods are ordered by the month and day written in their label.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, NumericType, StringType, StructField, StructType

from tidemart.functions.numbers import percent_label
from tidemart.functions.periods import MONTH_DAY_PATTERN, period_month, period_month_day, period_sort_keys
from tidemart.operators.order import Descending, ordered_category, with_ordinal
from tidemart.operators.select import bind_columns
from tidemart.operators.star import build_dimensions
from tidemart.operators.summarize import pivot_map, pivot_mean, pivot_unique
from tidemart.session import durable, work_dir
from tidemart.sources.tables import add_log_entry, literal_table, log_entries, read_table, sql_scan, table_replace
from tidemart.sources.versions import read_tables, replace_tables

#: Keywords that identify each role's column, searched in column order.
FEEDBACK_ROLES: dict[str, list[str]] = {
    "period": ["기간", "동향", "period"],
    "region": ["지역", "region"],
    "source": ["출처", "source"],
    "type": ["유형", "카테고리", "분류", "type"],
    "sentiment": ["부정", "sentiment"],
    "title": ["제목", "title"],
    "url": ["링크", "url"],
}

DIMENSION_ROLES = ["period", "region", "source", "type"]

#: The fixed sentiment dimension: 0 positive (긍정), 1 negative (부정).
SENTIMENTS = [(0, "긍정"), (1, "부정")]

#: Exact cell texts read as positive (0) and negative (1).
POSITIVE_TEXTS = ["긍정", "0", "False"]
NEGATIVE_TEXTS = ["부정", "1", "True"]

#: Any Unicode white space and the separators U+001C to U+001F.
WHITE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

#: Period label appended to the key list of the reindexed period summary.
EXTRA_PERIOD = "X월1일~X월14일"

DEFAULT_SOURCE = "공식포럼"

FACT_SCHEMA = StructType([
    StructField("feedback_id", LongType(), False),
    StructField("post_id", LongType(), False),
    StructField("period_id", LongType()),
    StructField("region_id", LongType()),
    StructField("source_id", LongType()),
    StructField("sentiment_id", LongType()),
    StructField("type_id", LongType()),
])


# ---------------------------------------------------------------------------
# Binding and recoding
# ---------------------------------------------------------------------------

def feedback_bindings(df: DataFrame) -> dict[str, str]:
    """Role -> column name for a post export; fails when a role has no column."""
    return bind_columns(df.columns, FEEDBACK_ROLES)


def sentiment_code(df: DataFrame, column: str) -> Column:
    """0, 1 or NULL for the mixed-type sentiment cell, chosen by the column's type.

    Text must match exactly (no trimming, case kept); a boolean column maps False/True,
    a numeric one 0/1; everything else is NULL.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit(1)).when(~c, F.lit(0)).cast("long")
    if isinstance(dtype, NumericType):
        return F.when(c == 0, F.lit(0)).when(c == 1, F.lit(1)).cast("long")
    return (
        F.when(c.isin(*POSITIVE_TEXTS), F.lit(0)).when(c.isin(*NEGATIVE_TEXTS), F.lit(1)).cast("long")
    )


def sentiment_recode(posts: DataFrame) -> DataFrame:
    col = feedback_bindings(posts)["sentiment"]
    return posts.select(
        "row_no", F.col(col).cast("string").alias("sentiment_text"), sentiment_code(posts, col).alias("sentiment_id")
    )


def bound_posts(posts: DataFrame) -> DataFrame:
    """Posts with role columns under their role names plus ``row_no`` and ``sentiment_id``."""
    b = feedback_bindings(posts)
    return posts.select(
        "row_no",
        *[F.col(b[r]).cast("string").alias(r) for r in DIMENSION_ROLES],
        F.col(b["title"]).cast("string").alias("title"),
        F.col(b["url"]).cast("string").alias("url"),
        sentiment_code(posts, b["sentiment"]).alias("sentiment_id"),
    )


# ---------------------------------------------------------------------------
# Mart
# ---------------------------------------------------------------------------

def feedback_dimensions(posts: DataFrame) -> DataFrame:
    """Long form (dimension, id, name) of the four value dimensions, built in one pass."""
    bound = bound_posts(posts)
    return build_dimensions(bound, {r: r for r in DIMENSION_ROLES})


def dimension_table(dims: DataFrame, role: str) -> DataFrame:
    return dims.where(F.col("dimension") == role).select(
        F.col("id").alias(f"{role}_id"), F.col("name").alias(f"{role}_name")
    )


def sentiment_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SENTIMENTS, "sentiment_id bigint, sentiment_name string")


def fact_keys(bound: DataFrame, dims: DataFrame) -> DataFrame:
    """Each post's five dimension ids (exact value match; NULL or unmatched gives NULL).

    Dimensions are stored tables, which Spark broadcasts if they are small, so that the
    post rows are not shuffled, however skewed a period or source is.
    """
    out = bound
    for role in DIMENSION_ROLES:
        d = dimension_table(dims, role)
        out = out.join(d, out[role] == d[f"{role}_name"], "left").drop(f"{role}_name")
    return out


def post_tables(numbered: DataFrame, dims: DataFrame) -> dict[str, DataFrame]:
    """The post table and the fact table of bound posts with their position ``_p``."""
    return {
        "raw_post": numbered.select(
            (F.col("_p") + 3000).alias("post_id"),
            F.coalesce("title", F.lit("")).alias("title"),
            F.coalesce("url", F.lit("")).alias("url"),
        ),
        "fact_user_feedback": fact_keys(numbered, dims).select(
            (F.col("_p") + 1).alias("feedback_id"),
            (F.col("_p") + 3000).alias("post_id"),
            "period_id", "region_id", "source_id", "sentiment_id", "type_id",
        ),
    }


def build_feedback_mart(posts: DataFrame) -> dict[str, DataFrame]:
    """All seven mart tables as DataFrames.

    The posts are numbered by ``row_no`` once, and both ``raw_post`` and the fact table
    read those numbers, so their ``post_id`` values always agree.
    """
    bound = bound_posts(posts)
    dims = build_dimensions(bound, {r: r for r in DIMENSION_ROLES})
    bound = with_ordinal(bound, [F.col("row_no")], name="_p")
    mart = {f"d_{r}": dimension_table(dims, r) for r in DIMENSION_ROLES}
    mart["d_sentiment"] = sentiment_dimension(posts.sparkSession)
    return mart | post_tables(bound, dims)


#: The columns of the seven tables.
MART_TABLES = {f"d_{r}": f"{r}_id long, {r}_name string" for r in [*DIMENSION_ROLES, "sentiment"]} | {
    "raw_post": "post_id long, title string, url string",
    "fact_user_feedback": FACT_SCHEMA,
}


#: Log of whole loads, and log of added batches, each entry naming the folder of its tables.
LOADS = "loaded_at long, folder string"
BATCHES = "batch_id string, folder string, posts long"


def load_feedback_mart(posts: DataFrame, mart_dir: str) -> DataFrame:
    """Whole feedback job: write the seven tables and return the written fact table.

    They go to a new folder, and one log entry then makes it the mart. A load that stops
    leaves the earlier mart as it was, and its readers can finish. Older folders stay.
    """
    spark, folder = posts.sparkSession, uuid.uuid4().hex
    for name, table in build_feedback_mart(posts).items():
        table.write.parquet(f"{mart_dir}/{folder}/{name}")
    add_log_entry(spark, f"{mart_dir}/loads", LOADS, (time.time_ns(), folder))
    return read_feedback_mart(spark, mart_dir)["fact_user_feedback"]


def read_feedback_mart(spark: SparkSession, mart_dir: str) -> dict[str, DataFrame]:
    """The seven tables of the last complete load."""
    loads = log_entries(spark, f"{mart_dir}/loads", LOADS)
    if not loads:
        raise FileNotFoundError(f"no feedback mart has been loaded in {mart_dir}")
    folder = f"{mart_dir}/{max(loads)['folder']}"
    return {name: spark.read.schema(columns).parquet(f"{folder}/{name}") for name, columns in MART_TABLES.items()}


def add_feedback_batch(posts: DataFrame, batch_id: str, mart_dir: str) -> None:
    """Add newly collected posts to a mart that grows by batches; ids once given stay.

    Values that a dimension lacks are numbered on from its largest id, and posts on from
    the last one. The batch counts once its log entry is written, so a stopped load can
    be repeated, and a batch that is in the log adds nothing. Load one batch at a time.
    """
    spark, folder = posts.sparkSession, uuid.uuid4().hex
    batches = log_entries(spark, f"{mart_dir}/batches", BATCHES)
    if batch_id in {b["batch_id"] for b in batches}:
        return
    bound = bound_posts(posts)
    if batches:
        mart = read_feedback_batches(spark, mart_dir)
        known = reduce(DataFrame.union, [
            mart[f"d_{r}"].select(F.lit(r).alias("dimension"), F.col(f"{r}_id").alias("id"), F.col(f"{r}_name").alias("name"))
            for r in DIMENSION_ROLES
        ])
    else:
        known = spark.createDataFrame([], "dimension string, id long, name string")
    added = build_dimensions(bound, {r: r for r in DIMENSION_ROLES}, known)
    before = sum(b["posts"] for b in batches)
    numbered = with_ordinal(bound, ["row_no"], name="_p", offset=before)
    tables = {f"d_{r}": dimension_table(added, r) for r in DIMENSION_ROLES}
    tables |= post_tables(numbered, known.union(added))
    for name, table in tables.items():
        table.write.parquet(f"{mart_dir}/{folder}/{name}")
    count = spark.read.parquet(f"{mart_dir}/{folder}/raw_post").count()
    add_log_entry(spark, f"{mart_dir}/batches", BATCHES, (batch_id, folder, count))


def read_feedback_batches(spark: SparkSession, mart_dir: str) -> dict[str, DataFrame]:
    """The tables of all completely added batches together."""
    folders = [b["folder"] for b in log_entries(spark, f"{mart_dir}/batches", BATCHES)]
    if not folders:
        raise FileNotFoundError(f"no batch has been added in {mart_dir}")
    mart = {
        name: spark.read.schema(columns).parquet(*[f"{mart_dir}/{folder}/{name}" for folder in folders])
        for name, columns in MART_TABLES.items() if name != "d_sentiment"
    }
    return mart | {"d_sentiment": sentiment_dimension(spark)}


def fact_orphans(mart: dict[str, DataFrame]) -> DataFrame:
    """(dimension, feedback_id, dangling_id) for fact ids with no dimension row; NULL ids pass.

    The fact is read once: its five ids are unpivoted into (dimension, id) pairs and
    checked by one anti-join against the ids of all dimensions.
    """
    roles = DIMENSION_ROLES + ["sentiment"]
    pairs = mart["fact_user_feedback"].select(
        "feedback_id",
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("dimension"), F.col(f"{r}_id").cast("long").alias("dangling_id")) for r in roles
        ])).alias("_p"),
    ).select("_p.dimension", "feedback_id", "_p.dangling_id").where(F.col("dangling_id").isNotNull())
    ids = None
    for r in roles:
        part = mart[f"d_{r}"].select(F.lit(r).alias("_dim"), F.col(f"{r}_id").cast("long").alias("_id"))
        ids = part if ids is None else ids.unionByName(part)
    cond = (F.col("dimension") == F.col("_dim")) & (F.col("dangling_id") == F.col("_id"))
    return pairs.join(ids, cond, "left_anti")


def damage_dimensions(mart: dict[str, DataFrame], names: list[str]) -> dict[str, DataFrame]:
    """A copy of the mart whose dimensions lost the rows named in ``names``."""
    if not names:
        return mart
    out = dict(mart)
    for role in DIMENSION_ROLES + ["sentiment"]:
        out[f"d_{role}"] = mart[f"d_{role}"].where(~F.col(f"{role}_name").isin(*names))
    return out


# ---------------------------------------------------------------------------
# Summary views
# ---------------------------------------------------------------------------

def _named_fact(mart: dict[str, DataFrame], roles: list[str]) -> DataFrame:
    """Fact rows with a non-NULL id for every role, with the role's value."""
    fact = mart["fact_user_feedback"]
    for role in roles:
        fact = fact.where(F.col(f"{role}_id").isNotNull())
        if f"{role}_name" not in fact.columns:
            fact = fact.join(mart[f"d_{role}"], f"{role}_id", "inner")
    return fact


def period_summary(mart: dict[str, DataFrame]) -> DataFrame:
    return _named_fact(mart, ["period"]).groupBy("period_name").agg(F.count(F.lit(1)).alias("post_count"))


def share_within(counts: DataFrame, within: list[str], n: str = "n", name: str = "share") -> DataFrame:
    """``100 * n / total of n within the group``, on already aggregated rows."""
    total = F.sum(n).over(Window.partitionBy(*within))
    return counts.withColumn(name, F.lit(100.0) * F.col(n) / total).drop(n)


def _pair_share(mart: dict[str, DataFrame], role: str) -> DataFrame:
    counts = _named_fact(mart, ["period", role]).groupBy("period_name", f"{role}_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return share_within(counts, ["period_name"])


def region_summary(mart: dict[str, DataFrame]) -> DataFrame:
    return _pair_share(mart, "region")


def source_summary(mart: dict[str, DataFrame]) -> DataFrame:
    return _pair_share(mart, "source")


def sentiment_summary(mart: dict[str, DataFrame]) -> DataFrame:
    """Sentiment share per period, under the headers the trend chart reads:
    기간 (period), 부정여부 (is-negative), 비율(%) (share)."""
    s = _pair_share(mart, "sentiment")
    return s.select(
        F.col("period_name").alias("기간"), F.col("sentiment_name").alias("부정여부"), F.col("share").alias("비율(%)")
    )


def market_sentiment(mart: dict[str, DataFrame], source: str = DEFAULT_SOURCE) -> DataFrame:
    """For one source: sentiment share within each (period, region)."""
    named = _named_fact(mart, ["source", "period", "region", "sentiment"]).where(F.col("source_name") == source)
    counts = named.groupBy("period_name", "region_name", "sentiment_name").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, ["period_name", "region_name"])


def busiest_period(mart: dict[str, DataFrame]) -> DataFrame:
    """One-row frame: the period with the most fact rows (ties: smallest name)."""
    return period_summary(mart).orderBy(F.col("post_count").desc(), F.col("period_name").asc()).limit(1).select(
        "period_name"
    )


def negative_types(mart: dict[str, DataFrame], period: str | None = None) -> DataFrame:
    """For one period (default the busiest): share of each type among negative posts."""
    named = _named_fact(mart, ["period", "type"]).where("sentiment_id = 1")
    if period is None:
        named = named.join(F.broadcast(busiest_period(mart)), "period_name", "left_semi")
    else:
        named = named.where(F.col("period_name") == period)
    counts = named.groupBy("period_name", "type_name").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, ["period_name"])


# ---------------------------------------------------------------------------
# Report tables
# ---------------------------------------------------------------------------

def post_volume_trend(summary: DataFrame) -> DataFrame:
    """Posts per period in calendar order (month, day, then label); the year is ignored."""
    md = summary.withColumn("_md", period_month_day("period_name")).select(
        "period_name", F.col("_md.month").alias("month"), F.col("_md.day").alias("day"), "post_count"
    )
    ranked = with_ordinal(md, ["month", "day", "period_name"], name="position", offset=1)
    return ranked.select("position", "period_name", "month", "day", "post_count")


def negative_rate_trend(sentiments: DataFrame) -> DataFrame:
    """Negative share per period in month order; periods without negative posts are absent."""
    neg = sentiments.where(F.col("부정여부") == "부정").select(
        F.col("기간").alias("period_name"), F.col("`비율(%)`").alias("negative_share")
    ).withColumn("month", period_month("period_name"))
    ranked = with_ordinal(neg, ["month", "period_name"], name="position", offset=1)
    return ranked.select("position", "period_name", "month", "negative_share")


def source_influence(sources: DataFrame) -> DataFrame:
    """Plain mean of each source's share over the periods where it appears, highest first."""
    means = sources.groupBy("source_name").agg(
        F.avg("share").alias("mean_share"), F.count(F.lit(1)).alias("periods")
    )
    ranked = with_ordinal(durable(means), [Descending("mean_share"), "source_name"], name="position", offset=1)
    return ranked.select("position", "source_name", "mean_share", "periods")


def negative_type_breakdown(types: DataFrame) -> DataFrame:
    """Types largest first as parts of 100 with a running total and a ``12.5%`` label.

    The rows are the types of one period, so the running total's window is bounded by
    the number of complaint types.
    """
    order = [F.col("share").desc(), F.col("type_name").asc()]
    w_all = Window.partitionBy()
    w_run = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pct = types.withColumn("percent", F.lit(100.0) * F.col("share") / F.sum("share").over(w_all))
    out = pct.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long")).withColumn(
        "cumulative", F.sum("percent").over(w_run)
    )
    return out.select("position", "type_name", "percent", "cumulative", percent_label("percent", 1).alias("label"))


def period_mix(shares: DataFrame, key: str) -> DataFrame:
    """Shares per period, wide: one column per ``key`` value (gaps 0), periods in month
    order (ties by label).

    The long shares are aggregated already; they are checkpointed so that finding the
    columns, the duplicate-cell guard and the pivot read one small table.
    """
    shares = durable(shares)
    columns = [r[0] for r in shares.select(key).distinct().orderBy(key).collect()]
    wide = pivot_unique(shares, "period_name", key, "share", pivot_values=columns, fill=0.0)
    ranked = with_ordinal(wide.withColumn("month", period_month("period_name")), ["month", "period_name"],
                          name="position", offset=1)
    return ranked.select("position", "period_name", *[F.col(f"`{c}`") for c in columns])


def region_mix(mart: dict[str, DataFrame]) -> DataFrame:
    """Share of each region per period, one column per region, in month order."""
    return period_mix(region_summary(mart), "region_name")


def sentiment_mix(mart: dict[str, DataFrame]) -> DataFrame:
    """Positive and negative share per period, one column per sentiment, in month order."""
    return period_mix(_pair_share(mart, "sentiment"), "sentiment_name")


def reindex_periods(posts: DataFrame, summary: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Conform the period summary to the period labels in order of first appearance.

    ``extra`` labels go last (unless already listed); labels without a summary row get
    a NULL count.
    """
    period_col = feedback_bindings(posts)["period"]
    firsts = posts.where(F.col(period_col).isNotNull()).groupBy(F.col(period_col).alias("period_name")).agg(
        F.min("row_no").alias("_first")
    )
    keys = firsts.select("period_name", F.lit(0).alias("_grp"), "_first")
    if extra:
        spark = posts.sparkSession
        add = spark.createDataFrame([(e, 1, i) for i, e in enumerate(extra)], "period_name string, _grp int, _first long")
        keys = keys.unionByName(add.join(firsts.select("period_name"), "period_name", "left_anti"))
    ranked = with_ordinal(keys, ["_grp", "_first"], name="list_pos")
    return ranked.join(summary, "period_name", "left").select("list_pos", "period_name", "post_count")


# ---------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------

def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_posts")


def mart_dir_for(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "feedback_mart", tag)


def feedback_mart_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_feedback_mart(_posts(spark, data_dir), mart_dir_for(spark, data_dir))


def feedback_column_binding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    b = feedback_bindings(posts)
    rows = [(role, b[role], posts.columns.index(b[role])) for role in FEEDBACK_ROLES]
    return spark.createDataFrame(rows, "role string, column_name string, column_position bigint")


def feedback_dimensions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dimensions in long form, each also written as its own table beside the mart."""
    dims = feedback_dimensions(_posts(spark, data_dir))
    base = mart_dir_for(spark, data_dir)
    for role in DIMENSION_ROLES:
        table_replace(dimension_table(dims, role), f"{base}/dimensions/d_{role}")
    return dims


def post_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feedback_mart(_posts(spark, data_dir))["raw_post"]


def sentiment_recode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_recode(_posts(spark, data_dir))


def post_dedupe_keep_first(posts: DataFrame) -> DataFrame:
    """Drop re-exported posts: among rows equal in every column but ``row_no`` (NULL
    equal to NULL), keep the one with the smallest ``row_no``."""
    content = [c for c in posts.columns if c != "row_no"]
    kept = posts.groupBy(*content).agg(F.min("row_no").alias("row_no"))
    return kept.select(*posts.columns)


def clean_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts with labels free of white space, one spelling per sentiment and no copies; and
    the posts whose sentiment could not be read."""
    b = feedback_bindings(posts)
    bare = {b[r]: F.nullif(F.regexp_replace(b[r], WHITE_SPACE, ""), F.lit("")) for r in [*DIMENSION_ROLES, "sentiment"]}
    plain, cell = posts.withColumns(bare), F.col(b["sentiment"])
    spelled = F.when(cell.isin(*POSITIVE_TEXTS), SENTIMENTS[0][1]).when(cell.isin(*NEGATIVE_TEXTS), SENTIMENTS[1][1])
    unread = plain.where(cell.isNotNull() & spelled.isNull()).select("row_no", cell.alias("sentiment"))
    return post_dedupe_keep_first(plain.withColumn(b["sentiment"], spelled)), unread


def feedback_post_cleaning_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all posts before a mart load; writes them, and a report of unread sentiments."""
    cleaned, unread = clean_posts(_posts(spark, data_dir))
    base = mart_dir_for(spark, data_dir)
    table_replace(unread, f"{base}/unread_sentiments")
    return table_replace(cleaned, f"{base}/clean_posts")


def post_dedupe_keep_first_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_dedupe_keep_first(_posts(spark, data_dir))


def feedback_fact_orphans_query(spark: SparkSession, data_dir: str, dropped: list[str] | None = None) -> DataFrame:
    """Load the mart, then check the tables as they were written."""
    base = mart_dir_for(spark, data_dir)
    load_feedback_mart(_posts(spark, data_dir), base)
    return fact_orphans(damage_dimensions(read_feedback_mart(spark, base), dropped or []))


#: Every negative post with its labels, title and link.
NEGATIVE_POSTS_SQL = """
SELECT f.feedback_id, p.period_name, r.region_name, s.source_name, t.type_name, w.title, w.url
FROM fact_user_feedback f
JOIN raw_post w ON w.post_id = f.post_id
LEFT JOIN d_period p ON p.period_id = f.period_id
LEFT JOIN d_region r ON r.region_id = f.region_id
LEFT JOIN d_source s ON s.source_id = f.source_id
LEFT JOIN d_type t ON t.type_id = f.type_id
WHERE f.sentiment_id = 1"""


def query_feedback_mart(spark: SparkSession, mart_dir: str, sql: str = NEGATIVE_POSTS_SQL) -> DataFrame:
    """The result of an SQL text over the written mart, whose tables go by their own names."""
    return sql_scan(spark, sql, read_feedback_mart(spark, mart_dir))


def negative_post_evidence_query(spark: SparkSession, data_dir: str, sql: str = NEGATIVE_POSTS_SQL) -> DataFrame:
    """Load the mart, then list its negative posts as evidence behind the reports."""
    base = mart_dir_for(spark, data_dir)
    load_feedback_mart(_posts(spark, data_dir), base)
    return query_feedback_mart(spark, base, sql)


def complaint_type_shift(cleaned: DataFrame) -> DataFrame:
    """Each complaint type's share of a period's negative posts, and its change since the
    period before in the calendar.

    Every type has a row in every period. Periods without a month and day in their label
    are left out.
    """
    b = feedback_bindings(cleaned)
    period, kind = F.col(b["period"]), F.col(b["type"])
    negative = (F.col(b["sentiment"]) == SENTIMENTS[1][1]) & kind.isNotNull() & period.rlike(MONTH_DAY_PATTERN)
    counts = durable(cleaned.where(negative).groupBy(period.alias("period_name"), kind.alias("type_name")).agg(
        F.count("*").alias("posts")
    ))
    totals = counts.groupBy("period_name").agg(F.sum("posts").alias("total")).withColumn("md", period_month_day("period_name"))
    periods = with_ordinal(totals, [F.col("md.month"), F.col("md.day"), "period_name"], name="period_rank").drop("md")
    # The report itself has a row for every pair of these two short lists.
    grid = periods.crossJoin(counts.select("type_name").distinct())
    filled = grid.join(counts, ["period_name", "type_name"], "left").select(
        "period_rank", "period_name", "type_name", F.coalesce("posts", F.lit(0)).alias("posts"),
        (100.0 * F.coalesce("posts", F.lit(0)) / F.col("total")).alias("share"),
    )
    before = F.lag("share").over(Window.partitionBy("type_name").orderBy("period_rank"))
    return filled.withColumn("change", F.round(F.col("share") - before, 9))


def complaint_type_shift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts among the complaint types of all cleaned posts."""
    return complaint_type_shift(clean_posts(_posts(spark, data_dir))[0])


def named_facts(posts: DataFrame) -> dict[str, DataFrame]:
    """The fact table for summaries: labels stand for their own ids, so no dimension is built or joined."""
    bound = bound_posts(posts)
    label = F.when(F.col("sentiment_id") == 0, SENTIMENTS[0][1]).when(F.col("sentiment_id") == 1, SENTIMENTS[1][1])
    return {"fact_user_feedback": bound.select(
        *[F.col(r).alias(f"{r}_{part}") for r in DIMENSION_ROLES for part in ("id", "name")],
        "sentiment_id", label.alias("sentiment_name"),
    )}


def sentiment_names(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Posts of every sentiment in ``names`` (``sentiment_id, sentiment_name``), a table written out by the caller."""
    counts = sentiment_recode(posts).groupBy("sentiment_id").agg(F.count("*").alias("posts"))
    return names.join(counts, "sentiment_id", "left").select("sentiment_id", "sentiment_name", F.coalesce("posts", F.lit(0)).alias("posts"))


def literal_table_query(spark: SparkSession, data_dir: str, rows: list[tuple] = SENTIMENTS) -> DataFrame:
    """The listed sentiment codes with their names and posts."""
    return sentiment_names(_posts(spark, data_dir), literal_table(spark, rows, "sentiment_id bigint, sentiment_name string"))


def ordered_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region shares of all periods, which compare by ``period_rank`` as the calendar does."""
    shares = region_summary(_view_mart(spark, data_dir))
    ranked = ordered_category(shares, "period_name", period_sort_keys("period_name", with_day=False), "period_rank")
    return ranked.select("period_name", "region_name", F.col("period_rank").cast("int"), "share")


def type_mix(posts: DataFrame) -> DataFrame:
    """Per period, the share of each complaint type in percent, as a map: there may be any number of types."""
    return pivot_map(_pair_share(named_facts(posts), "type"), "period_name", ["type_name"], "share", name="shares")


def type_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint types of all posts by period."""
    return type_mix(_posts(spark, data_dir))


def feedback_trend_summary(cleaned: DataFrame) -> DataFrame:
    """Posts and negative share for every combination of period, source and region, subtotals included.

    A missing name means all. Posts without a label count in the rows that leave its column
    open. One pass reads the posts; ``cube`` combines them before the shuffle.
    """
    b = feedback_bindings(cleaned)
    roles = ["period", "source", "region"]
    cell, negative = F.col(b["sentiment"]), F.count_if(F.col(b["sentiment"]) == SENTIMENTS[1][1])
    cube = cleaned.select(*[F.col(b[r]).alias(f"{r}_name") for r in roles], cell).cube(*[f"{r}_name" for r in roles]).agg(
        *[F.grouping(f"{r}_name").alias(f"_{r}") for r in roles], F.count("*").alias("posts"), negative.alias("negative_posts"),
        F.try_divide(100.0 * negative, F.count(cell)).alias("negative_share"),
    )
    chosen = [F.col(f"{r}_name").isNotNull() | (F.col(f"_{r}") == 1) for r in roles]
    return cube.where(chosen[0] & chosen[1] & chosen[2]).drop(*[f"_{r}" for r in roles])


def feedback_trend_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of all cleaned posts, written as the next version of its table."""
    base = f"{mart_dir_for(spark, data_dir)}_trend_summary"
    summary = feedback_trend_summary(clean_posts(_posts(spark, data_dir))[0])
    version = replace_tables({"summary": summary}, base)
    return read_tables(spark, base, {"summary": summary.schema}, version)["summary"]


def update_reaction_by_day(cleaned: DataFrame) -> DataFrame:
    """Posts and negative share of every day since a period began, late posts included.

    A period begins on the latest date with the month and day of its name that is not after
    the post. Posts are counted by period and day first, so all further steps see one row a day.
    """
    b = feedback_bindings(cleaned)
    cell, begin = F.col(b["sentiment"]), period_month_day("period_name")
    daily = cleaned.groupBy(F.col(b["period"]).alias("period_name"), F.to_date("collected_at").alias("_day")).agg(
        F.count("*").alias("posts"),
        F.try_divide(100.0 * F.count_if(cell == SENTIMENTS[1][1]), F.count(cell)).alias("negative_share"),
    )
    # Eight years back always reach a 29 February.
    years = [F.format_string("%04d-%02d-%02d", F.year("_day") - n, begin["month"], begin["day"]).try_cast("date") for n in range(9)]
    start = F.coalesce(*[F.when(year <= F.col("_day"), year) for year in years])
    days = daily.withColumn("start_date", start).where("start_date IS NOT NULL")
    to_date = F.sum("posts").over(Window.partitionBy("period_name", "start_date").orderBy("_day"))
    return days.select("period_name", "start_date", F.date_diff("_day", "start_date").alias("day"), "posts", "negative_share",
                       to_date.alias("posts_to_date"))


def update_reaction_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reaction to every update, from all cleaned posts."""
    return update_reaction_by_day(clean_posts(_posts(spark, data_dir))[0])


def _view_mart(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return named_facts(_posts(spark, data_dir))


def period_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_summary(_view_mart(spark, data_dir))


def region_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_summary(_view_mart(spark, data_dir))


def source_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_summary(_view_mart(spark, data_dir))


def market_sentiment_query(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return market_sentiment(_view_mart(spark, data_dir), source)


def negative_types_query(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    return negative_types(_view_mart(spark, data_dir), period)


def post_volume_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_volume_trend(period_summary(_view_mart(spark, data_dir)))


def source_influence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_influence(source_summary(_view_mart(spark, data_dir)))


def negative_rate_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_rate_trend(sentiment_summary(_view_mart(spark, data_dir)))


def negative_type_breakdown_query(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    return negative_type_breakdown(negative_types(_view_mart(spark, data_dir), period))


def sentiment_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_summary(_view_mart(spark, data_dir))


def region_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_mix(_view_mart(spark, data_dir))


def sentiment_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_mix(_view_mart(spark, data_dir))


def reindex_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    summary = period_summary(named_facts(posts))
    return reindex_periods(posts, summary, [EXTRA_PERIOD])


def market_sentiment_trend(shares: DataFrame) -> DataFrame:
    """Region x sentiment share per period, wide (one column per observed
    ``region-sentiment`` pair, gaps 0), in month and day order.

    The shares are already aggregated, so they are checkpointed once: finding the
    pivot columns, pivoting and numbering then read that small table."""
    shares = durable(shares)
    wide = pivot_mean(shares, "period_name", ["region_name", "sentiment_name"], "share", sep="-", fill=0.0)
    series = [c for c in wide.columns if c != "period_name"]
    md = wide.withColumn("_md", period_month_day("period_name"))
    ranked = with_ordinal(md, [F.col("_md.month"), F.col("_md.day"), F.col("period_name")], name="position", offset=1)
    return ranked.select("position", "period_name", *[F.col(f"`{s}`") for s in series])


def market_sentiment_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_sentiment_trend(market_sentiment(_view_mart(spark, data_dir)))


# ---------------------------------------------------------------------------
# The same results in plain SQL over feedback_posts (DuckDB dialect).
# ---------------------------------------------------------------------------

FEEDBACK_CTES_SQL = """
WITH p AS (
  SELECT row_no, period, region, source, post_type AS type, sentiment, title, url,
         row_number() OVER (ORDER BY row_no) - 1 AS p,
         CASE WHEN sentiment IN ('긍정', '0', 'False') THEN 0
              WHEN sentiment IN ('부정', '1', 'True') THEN 1 END AS sentiment_id
  FROM feedback_posts),
d_period AS (SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS period_id, v AS period_name
             FROM (SELECT DISTINCT period AS v FROM p WHERE period IS NOT NULL)),
d_region AS (SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS region_id, v AS region_name
             FROM (SELECT DISTINCT region AS v FROM p WHERE region IS NOT NULL)),
d_source AS (SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS source_id, v AS source_name
             FROM (SELECT DISTINCT source AS v FROM p WHERE source IS NOT NULL)),
d_type AS (SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS type_id, v AS type_name
           FROM (SELECT DISTINCT type AS v FROM p WHERE type IS NOT NULL)),
d_sentiment AS (SELECT * FROM (VALUES (0, '긍정'), (1, '부정')) AS t(sentiment_id, sentiment_name)),
f AS (
  SELECT CAST(p.p + 1 AS BIGINT) AS feedback_id, CAST(p.p + 3000 AS BIGINT) AS post_id,
         period_id, region_id, source_id, CAST(p.sentiment_id AS BIGINT) AS sentiment_id, type_id,
         period_name, region_name, source_name, sentiment_name, type_name
  FROM p
  LEFT JOIN d_period ON p.period = d_period.period_name
  LEFT JOIN d_region ON p.region = d_region.region_name
  LEFT JOIN d_source ON p.source = d_source.source_name
  LEFT JOIN d_type ON p.type = d_type.type_name
  LEFT JOIN d_sentiment ON p.sentiment_id = d_sentiment.sentiment_id),
period_summary AS (
  SELECT period_name, count(*) AS post_count FROM f WHERE period_id IS NOT NULL GROUP BY period_name),
source_summary AS (
  SELECT period_name, source_name, 100 * CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY period_name) AS share
  FROM f WHERE period_id IS NOT NULL AND source_id IS NOT NULL GROUP BY period_name, source_name),
sentiment_summary AS (
  SELECT period_name, sentiment_name,
         100 * CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY period_name) AS share
  FROM f WHERE period_id IS NOT NULL AND sentiment_id IS NOT NULL GROUP BY period_name, sentiment_name),
busiest AS (SELECT period_name FROM period_summary ORDER BY post_count DESC, period_name LIMIT 1),
negative_types AS (
  SELECT period_name, type_name, 100 * CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
  FROM f WHERE period_name = (SELECT period_name FROM busiest) AND sentiment_id = 1 AND type_id IS NOT NULL
  GROUP BY period_name, type_name)
"""

FEEDBACK_MART_LOAD_SQL = FEEDBACK_CTES_SQL + (
    "SELECT feedback_id, post_id, period_id, region_id, source_id, sentiment_id, type_id FROM f"
)
FEEDBACK_DIMENSIONS_SQL = FEEDBACK_CTES_SQL + """
SELECT 'period' AS dimension, period_id AS id, period_name AS name FROM d_period
UNION ALL SELECT 'region', region_id, region_name FROM d_region
UNION ALL SELECT 'source', source_id, source_name FROM d_source
UNION ALL SELECT 'type', type_id, type_name FROM d_type"""
POST_TABLE_SQL = FEEDBACK_CTES_SQL + (
    "SELECT CAST(p + 3000 AS BIGINT) AS post_id, coalesce(title, '') AS title, coalesce(url, '') AS url FROM p"
)
LITERAL_TABLE_SQL = FEEDBACK_CTES_SQL + """
SELECT n.sentiment_id, n.sentiment_name, count(p.row_no) AS posts
FROM (VALUES (0, '긍정'), (1, '부정')) AS n(sentiment_id, sentiment_name) LEFT JOIN p ON p.sentiment_id = n.sentiment_id
GROUP BY n.sentiment_id, n.sentiment_name"""
SENTIMENT_RECODE_SQL = FEEDBACK_CTES_SQL + (
    "SELECT row_no, sentiment AS sentiment_text, CAST(sentiment_id AS BIGINT) AS sentiment_id FROM p"
)
POST_DEDUPE_KEEP_FIRST_SQL = """
SELECT min(row_no) AS row_no, period, region, source, post_type, sentiment, title, url, collected_at,
       has_negative_word, remarks
FROM feedback_posts
GROUP BY period, region, source, post_type, sentiment, title, url, collected_at, has_negative_word, remarks"""
FEEDBACK_FACT_ORPHANS_SQL = FEEDBACK_CTES_SQL + """
SELECT 'period' AS dimension, feedback_id, period_id AS dangling_id FROM f
WHERE period_id IS NOT NULL AND period_id NOT IN (SELECT period_id FROM d_period)"""
PERIOD_SUMMARY_SQL = FEEDBACK_CTES_SQL + "SELECT * FROM period_summary"
SENTIMENT_SUMMARY_SQL = FEEDBACK_CTES_SQL + (
    'SELECT period_name AS "기간", sentiment_name AS "부정여부", share AS "비율(%)" FROM sentiment_summary'
)
REGION_SUMMARY_SQL = FEEDBACK_CTES_SQL + """
SELECT period_name, region_name, 100 * CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY period_name) AS share
FROM f WHERE period_id IS NOT NULL AND region_id IS NOT NULL GROUP BY period_name, region_name"""
ORDERED_CATEGORY_SQL = f"""
WITH shares AS ({REGION_SUMMARY_SQL})
SELECT period_name, region_name, dense_rank() OVER (ORDER BY coalesce(
  try_cast(nullif(regexp_extract(period_name, '([0-9]+)월', 1), '') AS INT), 0), period_name) - 1 AS period_rank, share
FROM shares"""
SOURCE_SUMMARY_SQL = FEEDBACK_CTES_SQL + "SELECT * FROM source_summary"
MARKET_SENTIMENT_SQL = FEEDBACK_CTES_SQL + """
SELECT period_name, region_name, sentiment_name,
       100 * CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY period_name, region_name) AS share
FROM f WHERE source_name = '공식포럼' AND period_id IS NOT NULL AND region_id IS NOT NULL AND sentiment_id IS NOT NULL
GROUP BY period_name, region_name, sentiment_name"""
NEGATIVE_TYPES_SQL = FEEDBACK_CTES_SQL + "SELECT * FROM negative_types"
POST_VOLUME_TREND_SQL = FEEDBACK_CTES_SQL + """,
md AS (
  SELECT period_name, post_count,
         coalesce(TRY_CAST(nullif(regexp_extract(period_name, '([0-9]+)월([0-9]+)일', 1), '') AS INTEGER), 0) AS month,
         coalesce(TRY_CAST(nullif(regexp_extract(period_name, '([0-9]+)월([0-9]+)일', 2), '') AS INTEGER), 0) AS day
  FROM period_summary)
SELECT CAST(row_number() OVER (ORDER BY month, day, period_name) AS BIGINT) AS position, period_name, month, day,
       post_count
FROM md"""
SOURCE_INFLUENCE_SQL = FEEDBACK_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg(share) DESC, source_name) AS BIGINT) AS position, source_name,
       avg(share) AS mean_share, count(*) AS periods
FROM source_summary GROUP BY source_name"""
NEGATIVE_RATE_TREND_SQL = FEEDBACK_CTES_SQL + """,
neg AS (
  SELECT period_name, share AS negative_share,
         coalesce(TRY_CAST(nullif(regexp_extract(period_name, '([0-9]+)월', 1), '') AS INTEGER), 0) AS month
  FROM sentiment_summary WHERE sentiment_name = '부정')
SELECT CAST(row_number() OVER (ORDER BY month, period_name) AS BIGINT) AS position, period_name, month,
       negative_share
FROM neg"""
NEGATIVE_TYPE_BREAKDOWN_SQL = FEEDBACK_CTES_SQL + """,
pct AS (SELECT type_name, share, 100 * share / sum(share) OVER () AS percent FROM negative_types)
SELECT CAST(row_number() OVER (ORDER BY share DESC, type_name) AS BIGINT) AS position, type_name, percent,
       sum(percent) OVER (ORDER BY share DESC, type_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
       printf('%.1f', round_even(percent, 1)) || '%' AS label
FROM pct"""
REINDEX_ROWS_SQL = FEEDBACK_CTES_SQL + """,
keys AS (
  SELECT period AS period_name, 0 AS grp, min(row_no) AS first FROM feedback_posts
  WHERE period IS NOT NULL GROUP BY period
  UNION ALL
  SELECT 'X월1일~X월14일', 1, 0
  WHERE 'X월1일~X월14일' NOT IN (SELECT period FROM feedback_posts WHERE period IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY grp, first) - 1 AS BIGINT) AS list_pos, k.period_name, s.post_count
FROM keys k LEFT JOIN period_summary s USING (period_name)"""
