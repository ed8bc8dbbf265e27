"""Game-catalog mart and its value reports.

Two extracts feed the mart: a catalog crawl (``catalog_games``: appid, name, price,
release_date, genres as ``a;b;c``) and a usage extract (``usage_stats``: playtime,
owner band, review counts). The job

1. keeps appids present in both extracts. Exact repeated rows count once; an appid
   that still has two different rows in either extract is quarantined, because
   neither row can be trusted as the game's record;
2. writes ``dim_game``, ``dim_genre`` (distinct genre tokens with dense ids in code
   point order), ``bridge_game_genre`` (one row per token occurrence),
   ``fact_playtime`` and ``fact_review``, after checking primary, unique and foreign
   keys;
3. serves summary views (per genre, per game-genre link, per game) and the ranked
   report tables that the charts draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemart.functions.numbers import rank_label, safe_rate, smoothed_ratio
from tidemart.functions.text import split_tokens
from tidemart.operators.joins import merge
from tidemart.operators.order import Descending, min_max_scale, top_k, with_ordinal
from tidemart.operators.star import build_dimension, unique_key_violations
from tidemart.plans.reviews import OK, app_review_summary_query, classified_responses, review_dedupe_latest_query
from tidemart.session import durable, work_dir
from tidemart.sources.tables import read_table, table_replace
from tidemart.sources.versions import read_tables, replace_tables

MART_SCHEMAS: dict[str, StructType] = {
    "dim_game": StructType([
        StructField("appid", LongType(), False),
        StructField("name", StringType()),
        StructField("release_date", StringType()),
        StructField("price", DoubleType()),
    ]),
    "dim_genre": StructType([
        StructField("genre_id", LongType(), False),
        StructField("genre_name", StringType()),
    ]),
    "bridge_game_genre": StructType([
        StructField("appid", LongType(), False),
        StructField("token_position", IntegerType(), False),
        StructField("genre_id", LongType()),
    ]),
    "fact_playtime": StructType([
        StructField("appid", LongType(), False),
        StructField("avg_playtime", LongType()),
        StructField("median_playtime", LongType()),
        StructField("owners_text", StringType()),
    ]),
    "fact_review": StructType([
        StructField("appid", LongType(), False),
        StructField("positive_cnt", LongType()),
        StructField("negative_cnt", LongType()),
        StructField("positive_rate", DoubleType()),
    ]),
}

#: Rows of conflicting games, as JSON text.
QUARANTINE = "extract string, appid long, row string"


# ---------------------------------------------------------------------------
# Accepting games
# ---------------------------------------------------------------------------

def single_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are all identical (NULL equal to NULL), with that row.

    One aggregation computes the smallest and largest row per key; they are equal
    exactly when the key has no conflicting rows. Both are partial aggregates, so a
    hot key is combined before the shuffle.
    """
    rest = [c for c in df.columns if c != key]
    row = F.struct(*rest)
    agg = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, *[F.col(f"_lo.{c}").alias(c) for c in rest])


def accepted_games(catalog: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per accepted appid: the catalog row joined to the usage row.

    Columns: appid, name, price, release_date, genres (catalog side), average_forever,
    median_forever, owners, positive, negative (usage side).
    """
    cat = single_row_per_key(catalog.select("appid", "name", "price", "release_date", "genres"), "appid")
    use = single_row_per_key(
        usage.select("appid", "name", "price", "average_forever", "median_forever", "owners", "positive", "negative"),
        "appid",
    ).drop("name", "price")
    return cat.join(use, "appid", "inner")


def rejected_appids(catalog: DataFrame, usage: DataFrame, accepted: DataFrame) -> DataFrame:
    """Appids present in both extracts but refused for conflicting rows."""
    both = catalog.select("appid").distinct().join(usage.select("appid").distinct(), "appid", "inner")
    return both.join(accepted.select("appid"), "appid", "left_anti")


# ---------------------------------------------------------------------------
# Mart tables
# ---------------------------------------------------------------------------

def genre_tokens(accepted: DataFrame) -> DataFrame:
    """(appid, token_position, genre_name): genres split on ';', each token stripped."""
    return accepted.where(F.col("genres").isNotNull()).select(
        "appid", F.posexplode(split_tokens("genres")).alias("token_position", "genre_name")
    )


def game_tables(accepted: DataFrame) -> dict[str, DataFrame]:
    """The mart tables with one row per accepted game."""
    return {
        "dim_game": accepted.select("appid", "name", "release_date", "price"),
        "fact_playtime": accepted.select(
            "appid",
            F.col("average_forever").alias("avg_playtime"),
            F.col("median_forever").alias("median_playtime"),
            F.col("owners").alias("owners_text"),
        ),
        "fact_review": accepted.select(
            "appid",
            F.col("positive").alias("positive_cnt"),
            F.col("negative").alias("negative_cnt"),
            safe_rate("positive", "negative").alias("positive_rate"),
        ),
    }


def build_game_mart(catalog: DataFrame, usage: DataFrame) -> dict[str, DataFrame]:
    """The five mart tables as DataFrames, plus ``rejected_appids``.

    The accepted join feeds all five tables, so it is checkpointed once: every table
    reads the same rows and the extracts are scanned and shuffled only once.
    """
    accepted = durable(accepted_games(catalog, usage))
    tokens = genre_tokens(accepted)
    dim_genre = build_dimension(tokens, "genre_name", "genre_id", "genre_name")
    bridge = tokens.join(dim_genre, "genre_name", "inner").select(
        "appid", F.col("token_position").cast("int").alias("token_position"), "genre_id"
    )
    return game_tables(accepted) | {
        "dim_genre": dim_genre,
        "bridge_game_genre": bridge,
        "rejected_appids": rejected_appids(catalog, usage, accepted),
    }


def mart_key_problems(mart: dict[str, DataFrame]) -> dict[str, int]:
    """Counts of primary-key, unique and foreign-key violations across the mart
    (one entry per check, 0 when it passes)."""
    from tidemart.operators.star import foreign_key_violations

    problems = {
        "dim_game.appid duplicate": mart["dim_game"].groupBy("appid").count().where("count > 1"),
        "dim_genre.genre_id duplicate": mart["dim_genre"].groupBy("genre_id").count().where("count > 1"),
        "dim_genre.genre_name duplicate": mart["dim_genre"].groupBy("genre_name").count().where("count > 1"),
        "fact_playtime.appid duplicate": mart["fact_playtime"].groupBy("appid").count().where("count > 1"),
        "fact_review.appid duplicate": mart["fact_review"].groupBy("appid").count().where("count > 1"),
        "bridge.appid orphan": foreign_key_violations(mart["bridge_game_genre"], "appid", mart["dim_game"]),
        "bridge.genre_id orphan": foreign_key_violations(mart["bridge_game_genre"], "genre_id", mart["dim_genre"]),
        "fact_playtime.appid orphan": foreign_key_violations(mart["fact_playtime"], "appid", mart["dim_game"]),
        "fact_review.appid orphan": foreign_key_violations(mart["fact_review"], "appid", mart["dim_game"]),
    }
    # One job: every check's offending rows, tagged with the check, counted together.
    tagged = [df.select(F.lit(name).alias("check")) for name, df in problems.items()]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    found = {r["check"]: r["count"] for r in union.groupBy("check").count().collect()}
    return {name: found.get(name, 0) for name in problems}


def mart_reset(spark: SparkSession, mart_dir: str) -> None:
    """Replace the five mart tables by empty ones, all at once."""
    replace_tables({name: spark.createDataFrame([], schema) for name, schema in MART_SCHEMAS.items()}
                   | {"quarantine_appids": spark.createDataFrame([], QUARANTINE)}, mart_dir)


def conflicting_appids(catalog: DataFrame, usage: DataFrame) -> DataFrame:
    """The appids that either extract repeats with different rows."""
    repeated = [unique_key_violations(extract, ["appid"]).where("distinct_rows > 1").select("appid")
                for extract in (catalog, usage)]
    return repeated[0].union(repeated[1]).distinct()


def load_game_mart(catalog: DataFrame, usage: DataFrame, mart_dir: str) -> DataFrame:
    """Whole game job; returns (table_name, rows) for every written table.

    Every conflicting appid, in both extracts or in one, goes to the table
    ``quarantine_appids`` with its rows. Keys are checked before anything is written. The new
    tables then replace the whole mart at once; a load that fails or stops leaves it as it was.
    """
    spark = catalog.sparkSession
    mart = build_game_mart(catalog, usage)
    problems = {k: v for k, v in mart_key_problems(mart).items() if v}
    if problems:
        raise ValueError(f"game mart key check failed: {problems}")
    quarantine = catalog.withColumn("extract", F.lit("catalog_games")).select(
        "extract", "appid", F.to_json(F.struct(*catalog.columns)).alias("row")
    ).unionByName(
        usage.withColumn("extract", F.lit("usage_stats")).select(
            "extract", "appid", F.to_json(F.struct(*usage.columns)).alias("row")
        )
    ).join(conflicting_appids(catalog, usage), "appid", "left_semi")
    tables = {name: mart[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) for name, schema in MART_SCHEMAS.items()}
    version = replace_tables(tables | {"quarantine_appids": quarantine.select("extract", "appid", "row")}, mart_dir)
    written = read_game_mart(spark, mart_dir, version)
    counts = [(name, written[name].count()) for name in MART_SCHEMAS]
    return spark.createDataFrame([*counts, ("rejected_appids", mart["rejected_appids"].count())], "table_name string, rows bigint")


def read_game_mart(spark: SparkSession, mart_dir: str, version: int | None = None) -> dict[str, DataFrame]:
    """The mart tables and ``quarantine_appids`` of the last complete load, or of an earlier version."""
    return read_tables(spark, mart_dir, MART_SCHEMAS | {"quarantine_appids": QUARANTINE}, version)


def upsert_dim_game(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a catalog crawl into ``dim_game``: batch rows replace or add, others stay.

    The batch is first reduced to one row per appid: the lowest price (NULL last),
    then the smallest name. Applying the same batch twice gives the same table.
    """
    order = F.struct(F.col("price").isNull(), F.col("price"), F.col("name"), F.col("release_date"))
    best = batch.groupBy("appid").agg(
        F.min_by(F.struct("name", "release_date", "price"), order).alias("_r")
    ).select("appid", "_r.name", "_r.release_date", "_r.price")
    kept = target.join(best.select("appid"), "appid", "left_anti")
    return kept.select("appid", "name", "release_date", "price").unionByName(best)


# ---------------------------------------------------------------------------
# Views over the mart
# ---------------------------------------------------------------------------

def _bridge_named(mart: dict[str, DataFrame]) -> DataFrame:
    return mart["bridge_game_genre"].join(mart["dim_genre"], "genre_id", "inner")


def playtime_stats(mart: dict[str, DataFrame]) -> DataFrame:
    """One row per bridge row with the game's name, price and average playtime."""
    games = mart["dim_game"].select("appid", "name", "price").join(
        mart["fact_playtime"].select("appid", "avg_playtime"), "appid", "left"
    )
    return _bridge_named(mart).join(games, "appid", "left").select(
        "appid", "token_position", "genre_id", "genre_name", "name", "price", "avg_playtime"
    )


def review_stats(mart: dict[str, DataFrame]) -> DataFrame:
    """One row per bridge row with the game's name, review counts and positive rate."""
    games = mart["dim_game"].select("appid", "name").join(
        mart["fact_review"].select("appid", "positive_cnt", "negative_cnt", "positive_rate"), "appid", "left"
    )
    return _bridge_named(mart).join(games, "appid", "left").select(
        "appid", "token_position", "genre_id", "genre_name", "name", "positive_cnt", "negative_cnt", "positive_rate"
    )


def game_profile(accepted: DataFrame) -> DataFrame:
    """What the reports need of each accepted game, its genres included."""
    return accepted.select(
        "appid", "name", "price", "genres", F.col("average_forever").alias("avg_playtime"), F.col("owners").alias("owners_text"),
        safe_rate("positive", "negative").alias("positive_rate"), (F.col("positive") + F.col("negative")).alias("votes"),
    )


def genre_summary(accepted: DataFrame) -> DataFrame:
    """Per genre: plain means of playtime, price and positive rate over its games, one that
    names it twice counting twice. The genre's name is at hand, so no dimension is built."""
    rows = game_profile(accepted).where("genres IS NOT NULL").withColumn("genre_name", F.explode(split_tokens("genres")))
    return rows.groupBy("genre_name").agg(
        F.avg("avg_playtime").alias("avg_playtime"),
        F.avg("price").alias("avg_price"),
        F.avg("positive_rate").alias("avg_positive_rate"),
        F.count(F.lit(1)).alias("games"),
    )


def market_opportunity(accepted: DataFrame, playtime_weight: float = 1.0) -> DataFrame:
    """Per game price, playtime, positive rate and an opportunity index.

    The index rewards games that hold players for long and are well reviewed while
    costing little: ``positive_rate * ln(1 + avg_playtime) / ln(2 + price)``. It is
    NULL when an input is NULL. ``playtime_weight`` raises or lowers the weight of
    playtime (as an exponent on the log term).
    """
    g = game_profile(accepted)
    index = (
        F.col("positive_rate")
        * F.pow(F.log1p(F.col("avg_playtime").cast("double")), F.lit(playtime_weight))
        / F.log(F.lit(2.0) + F.col("price"))
    )
    return g.select(
        "appid", "name", "price", "avg_playtime", "positive_rate",
        F.when(F.col("price") >= 0, index).alias("market_opportunity_index"),
    )


# ---------------------------------------------------------------------------
# Report tables
# ---------------------------------------------------------------------------

def genre_top_playtime(summary: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_k(summary.where(F.col("avg_playtime").isNotNull()),
                   [F.col("avg_playtime").desc(), F.col("genre_name").asc()], k)
    return ranked.select("rank", "genre_name", "avg_playtime")


def genre_price_vs_playtime(summary: DataFrame) -> DataFrame:
    return summary.select("genre_name", F.col("avg_price").alias("x"), F.col("avg_playtime").alias("y"))


def genre_cost_per_minute(summary: DataFrame, k: int = 20) -> DataFrame:
    """Genres with the lowest ``avg_price / (avg_playtime + 1)``."""
    gap = summary.withColumn("price_time_gap", smoothed_ratio("avg_price", "avg_playtime"))
    ranked = top_k(gap.where(F.col("price_time_gap").isNotNull()),
                   [F.col("price_time_gap").asc(), F.col("genre_name").asc()], k)
    return ranked.select("rank", "genre_name", "avg_price", "avg_playtime", "price_time_gap")


def genre_lowest_approval(summary: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_k(summary.where(F.col("avg_positive_rate").isNotNull()),
                   [F.col("avg_positive_rate").asc(), F.col("genre_name").asc()], k)
    return ranked.select("rank", "genre_name", "avg_positive_rate")


def genre_playtime_vs_approval(summary: DataFrame) -> DataFrame:
    return summary.select("genre_name", F.col("avg_playtime").alias("x"), F.col("avg_positive_rate").alias("y"))


def best_value_games(accepted: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` games with most playtime per unit of price, ranked, labelled and scaled.

    ``value_score = avg_playtime / (price + 1)``; games need at least one genre.
    ``norm`` scales the score to 0-1 within the kept games only.
    """
    games = game_profile(accepted).where("genres IS NOT NULL")
    scored = games.withColumn("value_score", smoothed_ratio("avg_playtime", "price")).where(
        F.col("value_score").isNotNull()
    )
    ranked = top_k(scored, [F.col("value_score").desc(), F.col("appid").asc()], k)
    ranked = min_max_scale(ranked, "value_score", "norm")
    return ranked.select(
        "rank", "appid", "name", "price", "avg_playtime", "value_score",
        rank_label("rank", "name").alias("label"),
        "norm",
        F.format_string("%.0f", F.bround("value_score", 0)).alias("score_text"),
    )


# ---------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------

def _extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "catalog_games"), read_table(spark, data_dir, "usage_stats")


def _mart(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_game_mart(*_extracts(spark, data_dir))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_games(*_extracts(spark, data_dir))


def mart_dir_for(spark: SparkSession, data_dir: str) -> str:
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "game_mart", tag)


def game_mart_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_game_mart(*_extracts(spark, data_dir), mart_dir_for(spark, data_dir))


def game_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_tables(_accepted(spark, data_dir))["dim_game"]


def genre_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir)["dim_genre"]


def genre_bridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir)["bridge_game_genre"]


def playtime_fact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_tables(_accepted(spark, data_dir))["fact_playtime"]


def review_fact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_tables(_accepted(spark, data_dir))["fact_review"]


def unique_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, usage = _extracts(spark, data_dir)
    parts = [
        unique_key_violations(frame, ["appid"]).select(F.lit(name).alias("source_table"), "appid", "row_count", "distinct_rows")
        for name, frame in (("catalog_games", catalog), ("usage_stats", usage))
    ]
    return parts[0].unionByName(parts[1])


def foreign_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed review responses whose appid is not in ``dim_game``; responses = distinct requests."""
    payloads = read_table(spark, data_dir, "review_payloads").select("appid", "request_id").distinct()
    dim_game = game_tables(_accepted(spark, data_dir))["dim_game"].select("appid")
    orphans = payloads.join(dim_game, "appid", "left_anti")
    return orphans.groupBy("appid").agg(F.count(F.lit(1)).alias("responses"))


def game_catalog_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole catalog crawl into dim_game and write it as the table's next version."""
    catalog, _ = _extracts(spark, data_dir)
    target = game_tables(_accepted(spark, data_dir))["dim_game"]
    base = f"{mart_dir_for(spark, data_dir)}_upserts"
    version = replace_tables({"dim_game": upsert_dim_game(target, catalog)}, base)
    return read_tables(spark, base, {"dim_game": MART_SCHEMAS["dim_game"]}, version)["dim_game"]


def one_sided_appids(catalog: DataFrame, usage: DataFrame) -> DataFrame:
    """``appid, extract``: the games that only one extract has, once each, with its name."""
    both = catalog.select("appid", F.lit("catalog_games").alias("extract")).union(
        usage.select("appid", F.lit("usage_stats").alias("extract"))
    )
    sides = both.groupBy("appid").agg(F.min("extract").alias("extract"), F.max("extract").alias("other"))
    return sides.where("extract = other").drop("other")


def game_extract_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts side by side, one row per pair with the same appid; writes the games
    that only one of them has."""
    catalog, usage = _extracts(spark, data_dir)
    table_replace(one_sided_appids(catalog, usage), f"{mart_dir_for(spark, data_dir)}/one_sided_appids")
    return merge(catalog, usage, ["appid"], suffixes=("_kg", "_spy"))


def review_fetch_plan(accepted: DataFrame, reviews: DataFrame, responses: DataFrame) -> DataFrame:
    """What the next review crawl should ask for: every accepted game with the reviews held and missing and
    the outcome of its last request, most missing first.

    ``reviews`` has one row per review held, ``responses`` one per request with its status.
    """
    held = reviews.groupBy("appid").agg(F.count("*").alias("held"))
    asked = responses.groupBy("appid").agg(
        F.max(F.struct("requested_at", "request_id", "status"))["status"].alias("last_status"),
        F.max(F.when(F.col("status") == OK, F.col("requested_at"))).alias("last_success"),
    )
    reviews_held = F.coalesce("held", F.lit(0))
    plan = accepted.join(held, "appid", "left").join(asked, "appid", "left").select(
        "appid", "name", reviews_held.alias("reviews_held"),
        F.greatest(F.col("positive") + F.col("negative") - reviews_held, F.lit(0)).alias("reviews_missing"),
        F.coalesce("last_status", F.lit("never")).alias("last_status"), "last_success",
    )
    ranked = with_ordinal(plan, [Descending("reviews_missing"), "appid"], name="position", offset=1)
    return ranked.select("position", *plan.columns)


def review_fetch_plan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan for all games of the mart."""
    responses = classified_responses(read_table(spark, data_dir, "review_payloads"))
    return review_fetch_plan(_accepted(spark, data_dir), review_dedupe_latest_query(spark, data_dir), responses)


def genre_owner_band_mix(accepted: DataFrame) -> DataFrame:
    """Per genre, its games in each owner band and their share in percent; a game counts once per genre."""
    genres = F.explode(F.array_distinct(split_tokens("genres")))
    pairs = game_profile(accepted).where("genres IS NOT NULL").withColumn("genre_name", genres)
    games = pairs.groupBy("genre_name", "owners_text").agg(F.count("*").alias("games"))
    whole = F.sum("games").over(Window.partitionBy("genre_name"))
    return games.withColumn("share", F.lit(100.0) * F.col("games") / whole)


def genre_owner_band_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_owner_band_mix(_accepted(spark, data_dir))


def game_approval_gap(accepted: DataFrame, reviews: DataFrame) -> DataFrame:
    """How much kinder the fetched reviews (one summary row per ``appid``) are than the usage counts."""
    return (
        game_profile(accepted).where("votes > 0")
        .join(reviews.where("voted_up_share IS NOT NULL").select("appid", "reviews", "voted_up_share"), "appid")
        .select("appid", "name", "reviews", "positive_rate", "voted_up_share",
                F.round(F.col("voted_up_share") - F.col("positive_rate"), 9).alias("gap"))
    )


def game_approval_gap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_approval_gap(_accepted(spark, data_dir), app_review_summary_query(spark, data_dir))


def genre_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_summary(_accepted(spark, data_dir))


def playtime_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return playtime_stats(_mart(spark, data_dir))


def review_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_stats(_mart(spark, data_dir))


def market_opportunity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_opportunity(_accepted(spark, data_dir))


def genre_top_playtime_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_top_playtime(genre_summary(_accepted(spark, data_dir)))


def genre_price_vs_playtime_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_price_vs_playtime(genre_summary(_accepted(spark, data_dir)))


def genre_cost_per_minute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_cost_per_minute(genre_summary(_accepted(spark, data_dir)))


def genre_lowest_approval_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_lowest_approval(genre_summary(_accepted(spark, data_dir)))


def genre_playtime_vs_approval_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_playtime_vs_approval(genre_summary(_accepted(spark, data_dir)))


def best_value_games_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_value_games(_accepted(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the two extracts (DuckDB dialect), used by
# the tests as an independent statement of what each query returns.
# ---------------------------------------------------------------------------

#: Unicode white space plus U+001C..U+001F, as an RE2 character class.
_WS = r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

GAME_MART_CTES_SQL = f"""
WITH c AS (SELECT DISTINCT appid, name, price, release_date, genres FROM catalog_games),
u AS (SELECT DISTINCT appid, name, price, average_forever, median_forever, owners, positive, negative FROM usage_stats),
cok AS (SELECT * FROM c WHERE appid IN (SELECT appid FROM c GROUP BY appid HAVING count(*) = 1)),
uok AS (SELECT * FROM u WHERE appid IN (SELECT appid FROM u GROUP BY appid HAVING count(*) = 1)),
acc AS (
  SELECT cok.appid, cok.name, cok.price, cok.release_date, cok.genres,
         uok.average_forever, uok.median_forever, uok.owners, uok.positive, uok.negative
  FROM cok JOIN uok ON cok.appid = uok.appid),
toks AS (
  SELECT appid, list_transform(string_split(genres, ';'),
                               lambda t: regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g')) AS tl
  FROM acc WHERE genres IS NOT NULL),
tok AS (SELECT appid, CAST(unnest(range(len(tl))) AS INTEGER) AS token_position, unnest(tl) AS genre_name FROM toks),
dim_genre AS (
  SELECT CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id, genre_name
  FROM (SELECT DISTINCT genre_name FROM tok)),
bridge AS (SELECT tok.appid, tok.token_position, dim_genre.genre_id, dim_genre.genre_name
           FROM tok JOIN dim_genre USING (genre_name)),
game AS (
  SELECT appid, name, price, average_forever AS avg_playtime,
         CASE WHEN positive + negative = 0 THEN 0.0
              ELSE CAST(positive AS DOUBLE) / (positive + negative) END AS positive_rate
  FROM acc),
genre_summary AS (
  SELECT b.genre_name, avg(g.avg_playtime) AS avg_playtime, avg(g.price) AS avg_price,
         avg(g.positive_rate) AS avg_positive_rate, count(*) AS games
  FROM bridge b LEFT JOIN game g USING (appid)
  GROUP BY b.genre_name)
"""

GAME_DIMENSION_SQL = GAME_MART_CTES_SQL + "SELECT appid, name, release_date, price FROM acc"
GENRE_DIMENSION_SQL = GAME_MART_CTES_SQL + "SELECT genre_id, genre_name FROM dim_genre"
GENRE_BRIDGE_SQL = GAME_MART_CTES_SQL + "SELECT appid, token_position, genre_id FROM bridge"
PLAYTIME_FACT_SQL = GAME_MART_CTES_SQL + (
    "SELECT appid, average_forever AS avg_playtime, median_forever AS median_playtime, owners AS owners_text FROM acc"
)
REVIEW_FACT_SQL = GAME_MART_CTES_SQL + (
    "SELECT appid, positive AS positive_cnt, negative AS negative_cnt, positive_rate FROM acc JOIN game USING (appid)"
)
GENRE_SUMMARY_SQL = GAME_MART_CTES_SQL + "SELECT * FROM genre_summary"
PLAYTIME_STATS_SQL = GAME_MART_CTES_SQL + """
SELECT b.appid, b.token_position, b.genre_id, b.genre_name, g.name, g.price, g.avg_playtime
FROM bridge b LEFT JOIN game g USING (appid)"""
REVIEW_STATS_SQL = GAME_MART_CTES_SQL + """
SELECT b.appid, b.token_position, b.genre_id, b.genre_name, a.name,
       a.positive AS positive_cnt, a.negative AS negative_cnt, g.positive_rate
FROM bridge b LEFT JOIN acc a USING (appid) LEFT JOIN game g USING (appid)"""
GENRE_TOP_PLAYTIME_SQL = GAME_MART_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_playtime DESC, genre_name) AS BIGINT) AS rank, genre_name, avg_playtime
FROM genre_summary WHERE avg_playtime IS NOT NULL ORDER BY avg_playtime DESC, genre_name LIMIT 15"""
GENRE_PRICE_VS_PLAYTIME_SQL = GAME_MART_CTES_SQL + "SELECT genre_name, avg_price AS x, avg_playtime AS y FROM genre_summary"
GENRE_COST_PER_MINUTE_SQL = GAME_MART_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY gap, genre_name) AS BIGINT) AS rank, genre_name, avg_price, avg_playtime,
       gap AS price_time_gap
FROM (SELECT *, avg_price / nullif(avg_playtime + 1, 0) AS gap FROM genre_summary)
WHERE gap IS NOT NULL ORDER BY gap, genre_name LIMIT 20"""
GENRE_LOWEST_APPROVAL_SQL = GAME_MART_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_positive_rate, genre_name) AS BIGINT) AS rank, genre_name, avg_positive_rate
FROM genre_summary WHERE avg_positive_rate IS NOT NULL ORDER BY avg_positive_rate, genre_name LIMIT 15"""
GENRE_PLAYTIME_VS_APPROVAL_SQL = GAME_MART_CTES_SQL + (
    "SELECT genre_name, avg_playtime AS x, avg_positive_rate AS y FROM genre_summary"
)
BEST_VALUE_GAMES_SQL = GAME_MART_CTES_SQL + """,
scored AS (
  SELECT appid, name, price, avg_playtime, CAST(avg_playtime AS DOUBLE) / nullif(price + 1, 0) AS value_score
  FROM game WHERE appid IN (SELECT appid FROM bridge)),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY value_score DESC, appid) AS BIGINT) AS rank
  FROM scored WHERE value_score IS NOT NULL ORDER BY value_score DESC, appid LIMIT 20)
SELECT rank, appid, name, price, avg_playtime, value_score,
       CAST(rank AS VARCHAR) || '위 | ' || name AS label,
       (value_score - min(value_score) OVER ()) / nullif(max(value_score) OVER () - min(value_score) OVER (), 0) AS norm,
       printf('%.0f', round_even(value_score, 0)) AS score_text
FROM top"""
UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'catalog_games' AS source_table, appid, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT appid, name, price, release_date, genres, count(*) AS n FROM catalog_games GROUP BY ALL)
GROUP BY appid HAVING sum(n) > 1
UNION ALL
SELECT 'usage_stats', appid, sum(n), count(*)
FROM (SELECT appid, name, price, average_forever, median_forever, owners, positive, negative, count(*) AS n
      FROM usage_stats GROUP BY ALL)
GROUP BY appid HAVING sum(n) > 1"""
FOREIGN_KEY_VIOLATIONS_SQL = GAME_MART_CTES_SQL + """
SELECT appid, count(DISTINCT request_id) AS responses
FROM review_payloads WHERE appid NOT IN (SELECT appid FROM acc) GROUP BY appid"""
GAME_CATALOG_UPSERT_SQL = GAME_MART_CTES_SQL + """,
best AS (
  SELECT appid, arg_min([name, release_date, CAST(price AS VARCHAR)], (price IS NULL, price, name, release_date)) AS r,
         arg_min(price, (price IS NULL, price, name, release_date)) AS price
  FROM catalog_games GROUP BY appid)
SELECT appid, r[1] AS name, r[2] AS release_date, price FROM best
UNION ALL
SELECT appid, name, release_date, price FROM acc WHERE appid NOT IN (SELECT appid FROM best)"""
