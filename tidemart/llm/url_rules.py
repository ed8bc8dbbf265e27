"""Allow and block rules for hosts and path prefixes, applied by a sort-merge range join.

A rule covers an interval of the sorted urls of its host: from its path to the last
path that starts with it. Intervals nest. The sweep over a host's rules keeps a stack
of those that are open; between two boundaries its top decides. A url takes the state
at the last boundary before it, for its host and for every parent domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table

#: Host, path prefix, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UNRULED = "allow"
#: Sorts after every path that continues the text before it: no url holds this character.
LAST = "\U0010ffff"


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(name: Column) -> Column:
    """``www.example.org`` as ``org.example.www``: parents are prefixes of their subdomains."""
    return F.array_join(F.reverse(F.split(name, r"\.")), ".")


def boundaries(rules: DataFrame) -> DataFrame:
    """``key, at, rule, verdict``: the innermost open rule from each boundary of a host on.

    The depth of the stack is a running sum. Its top is the rule that last reached this
    depth. If a rule is repeated, the smaller verdict counts, so ``allow`` wins over ``block``.
    """
    once = rules.groupBy(reversed_host(F.col("host")).alias("key"), "host", "path").agg(F.min("verdict").alias("verdict"))
    ends = F.explode(F.array(
        F.struct(F.col("path").alias("at"), F.lit(1).alias("step")),
        F.struct(F.concat("path", F.lit(LAST)).alias("at"), F.lit(-1).alias("step")),
    ))
    sweep = Window.partitionBy("key").orderBy("at", "path")
    marks = once.select("key", "host", "path", "verdict", ends.alias("e")).select("*", "e.at", "e.step")
    deep = marks.withColumn("depth", F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
    opened = F.when(F.col("step") == 1, F.struct(F.concat("host", "path").alias("rule"), "verdict"))
    top = F.last(opened, ignorenulls=True).over(
        Window.partitionBy("key", "depth").orderBy("at", "path").rowsBetween(Window.unboundedPreceding, 0)
    )
    return deep.select("key", "at", F.when(F.col("depth") > 0, top).alias("top"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, unruled: str = UNRULED, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if
    the url's path starts with the rule's; the longest one wins, and ``unruled`` holds
    without one. A null url and one without ``://`` have an empty host and path. Rows
    may repeat. A host with many pages is spread over as many tasks as its share of the
    pages asks for, each with the host's rules.
    """
    spark = pages.sparkSession
    seen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = seen.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    marks = stored(boundaries(rules))
    ruled = marks.select("key").distinct()

    # The verdict depends on host and path alone, so each pair is looked up once.
    places = stored(urls.groupBy("host", "path").agg(F.count("*").alias("n")))
    labels = F.split("host", r"\.")
    parents = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(F.reverse(labels), F.lit(1), k), "."
    )))
    keyed = places.select("host", "path", parents.alias("key")).join(ruled, "key", "left_semi")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.count("*") * tasks / F.lit(max(1, places.count()))
    shares = stored(keyed.groupBy("key").agg(F.ceil(share).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("host", "path"), F.col("parts")).cast("int")
    asked = keyed.join(shares, "key").select("key", part.alias("part"), F.col("path").alias("at"), F.lit(1).alias("url"), "host")
    copies = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ruling = marks.join(shares, "key").select("key", copies.alias("part"), "at", F.lit(0).alias("url"), "top")
    merge = Window.partitionBy("key", "part").orderBy("at", "url").rowsBetween(Window.unboundedPreceding, 0)
    # A boundary without an open rule must end the one before it, so the state is wrapped.
    state = F.last(F.when(F.col("url") == 0, F.struct("top")), ignorenulls=True).over(merge)
    swept = asked.unionByName(ruling, allowMissingColumns=True).withColumn("state", state)
    fits = swept.where("url = 1 AND state.top IS NOT NULL").select("host", F.col("at").alias("path"), "state.top.*")
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best")
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unruled)).alias("verdict"),
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def url_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the rules."""
    return judge_urls(table(spark, data_dir, "pages"), rule_table(spark))
