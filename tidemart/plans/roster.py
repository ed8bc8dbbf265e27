"""Roster wrangling jobs over the tryout sheet (``player_scores``).

One row per tryout entry: ``row_no`` (sheet order, unique), ``label`` (applicant
number such as ``1234번``; an applicant entered twice has two rows with one label),
name, school, height, position, five season totals and grade. These jobs are the
everyday table work on it: reshaping columns, filling and dropping gaps, substitutions,
grading, patches and upserts, sorts, head and tail, positional and label lookups,
filters, descriptive statistics, grouped summaries and chart tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions import text
from tidemart.functions.numbers import row_total
from tidemart.operators import charts, clean, select, summarize
from tidemart.operators.order import Descending, head_rows, largest_values, reset_label, tail_rows, with_ordinal
from tidemart.session import durable
from tidemart.sources.tables import read_table

SCORES = ["points", "rebounds", "assists", "steals", "blocks"]
NUMERIC = ["height", "points", "rebounds", "assists", "steals", "blocks", "grade"]
#: Grade labels: a total above the threshold passes.
PASS, FAIL = "Pass", "Fail"
PASS_THRESHOLD = 100
#: Fill texts: 미정 (undecided) for text gaps, 미측정 (not measured) for a missing height.
UNDECIDED = "미정"
NOT_MEASURED = "미측정"
#: Replacement name for the largest school (통합고, merged school).
MERGED_SCHOOL = "통합고"
#: Suffix turning a short school name into the full one (등학교).
SCHOOL_SUFFIX = "등학교"


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_scores")


# ---------------------------------------------------------------------------
# Jobs on a roster DataFrame
# ---------------------------------------------------------------------------

def column_reshape(df: DataFrame) -> DataFrame:
    """Range-select name..position plus the last column, drop position, move grade
    first, rename name to player, add an all-NULL note and a constant season."""
    kept = select.columns_between(df, "name", "position") + [select.column_at(df, -1)]
    out = select.select_names(df, *dict.fromkeys(kept))
    out = select.drop_columns(out, "position")
    out = select.reorder_columns(out, ["grade"])
    out = select.rename_columns(out, {"name": "player"})
    out = select.constant_column(out, "note", None, "string")
    return select.constant_column(out, "season", 2025, "bigint")


def roster_fill_missing(df: DataFrame) -> DataFrame:
    filled = clean.fill_all(df, UNDECIDED)
    return filled.select(
        "row_no",
        F.col("school").alias("school_all"),
        F.col("position").alias("position_all"),
        clean.fill_column("blocks", 0).alias("blocks_zero"),
        clean.fill_column("height", NOT_MEASURED).alias("height_text"),
        clean.fill_from_column("points", row_total("rebounds", "assists", "steals")).alias(
            "points_or_total"
        ),
    )


def replace_school_position_rebounds(df: DataFrame) -> DataFrame:
    top = summarize.most_frequent(df, "school")
    out = clean.replace_values(df, {top: MERGED_SCHOOL} if top is not None else {}, ["school"])
    out = clean.replace_values(out, {"pg": "PG", "c": "C"}, ["position"])
    out = clean.replace_values(out, {0: 1}, ["rebounds"])
    return out.select("row_no", "school", "position", "rebounds")


def pass_fail_grading(df: DataFrame, threshold: int = PASS_THRESHOLD) -> DataFrame:
    graded = df.withColumn("total", row_total(*SCORES)).withColumn("result", F.lit(FAIL))
    graded = graded.withColumn("result", clean.update_where("result", F.col("total") > threshold, PASS))
    return graded.select("row_no", "total", "result")


def grade_report(df: DataFrame) -> DataFrame:
    """Per grade: rows and mean height and points, sorted by mean height (NULL last)."""
    means = df.groupBy("grade").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("height").alias("mean_height"), F.avg("points").alias("mean_points")
    )
    ranked = with_ordinal(durable(means), [F.isnull("mean_height"), "mean_height", "grade"], name="position", offset=1)
    return ranked.select("position", "grade", "rows", "mean_height", "mean_points")


def text_match_filters(df: DataFrame, prefix: str = "송", pattern: str = "P") -> DataFrame:
    tested = df.select(
        "row_no", "name", "position",
        text.starts_with("name", prefix).alias("starts"),
        text.contains("position", pattern).alias("contains"),
    )
    return tested.where(F.col("starts") | F.col("contains"))


def filter_and_or(df: DataFrame) -> DataFrame:
    top = summarize.most_frequent(df, "school")
    both = select.never_null((F.col("height") >= 185) & (F.col("school") == F.lit(top)))
    either = select.never_null((F.col("height") > 185) | (F.col("assists") >= 7))
    tested = df.select("row_no", both.alias("both"), either.alias("either"))
    return tested.where(F.col("both") | F.col("either"))


def drop_low_scorers(df: DataFrame, threshold: int = 50) -> DataFrame:
    low = select.filter_compare(df, "points", "<", threshold)
    return select.drop_matching_rows(df, "label", low).select("row_no", "label", "points")


def cell_lookup(df: DataFrame, label: str = "7번", column: str = "points", row: int = 5, col: int = 2) -> DataFrame:
    by_label = select.cell_by_label(df, "label", label, column, "row_no").select(
        F.lit("by_label").alias("kind"), "row_no", "value"
    )
    by_pos = select.cell_by_position(df, row, col, "row_no").select(F.lit("by_position").alias("kind"), "row_no", "value")
    return by_label.unionByName(by_pos)


def grouped_means(df: DataFrame) -> DataFrame:
    out = summarize.group_means_with_subtotals(df, "school", "grade", NUMERIC[:-1])
    return out.select("school", "grade", *NUMERIC[:-1])


def school_series(df: DataFrame) -> DataFrame:
    means = summarize.group_means(df, ["school"], ["points", "rebounds", "assists"])
    return charts.grouped_series(means, "school", ["points", "rebounds", "assists"])


def school_shares(df: DataFrame) -> DataFrame:
    counts = df.where(F.col("school").isNotNull()).groupBy("school").agg(F.count(F.lit(1)).alias("rows"))
    return charts.share_of_total(counts, "school", "rows").select("slice", "school", "rows", "percent", "cumulative")


# ---------------------------------------------------------------------------
# Queries over a folder of input tables
# ---------------------------------------------------------------------------

def column_reshape_query(spark, d):
    return column_reshape(_roster(spark, d))


def roster_fill_missing_query(spark, d):
    return roster_fill_missing(_roster(spark, d))


def roster_fill_text_query(spark, d, fill: str = "없음"):
    """The roster as text without gaps, for a printed sheet."""
    return clean.fill_text(_roster(spark, d), fill, exclude=["row_no"])


def drop_missing_rows_query(spark, d, how: str = "any"):
    return clean.drop_missing_rows(_roster(spark, d), how, exclude=["row_no", "label"]).select("row_no", "label")


def drop_sparse_columns_query(spark, d):
    counts = clean.null_counts(_roster(spark, d))
    return counts.select(
        F.col("position").cast("int").alias("position"), "column_name", "null_count",
        (F.col("null_count") == 0).alias("kept_any"), (F.col("null_count") < F.col("rows")).alias("kept_all"),
    )


def replace_values_query(spark, d):
    return replace_school_position_rebounds(_roster(spark, d))


def pass_fail_grading_query(spark, d):
    return pass_fail_grading(_roster(spark, d))


def sort_single_query(spark, d):
    ranked = with_ordinal(_roster(spark, d), [Descending("height"), "row_no"], name="position", offset=1)
    return ranked.select("position", "row_no", "height")


def sort_multi_query(spark, d):
    keys = [F.isnull("rebounds"), "rebounds", Descending("points"), "row_no"]
    ranked = with_ordinal(_roster(spark, d), keys, name="position", offset=1)
    return ranked.select("position", "row_no", "rebounds", "points")


def sort_by_label_query(spark, d):
    ranked = with_ordinal(_roster(spark, d), [Descending("label"), "row_no"], name="position", offset=1)
    return ranked.select("position", "row_no", "label")


def head_rows_query(spark, d, n: int = 5):
    return head_rows(_roster(spark, d), ["row_no"], n).select("position", "row_no", "label", "name")


def tail_rows_query(spark, d, n: int = 5):
    return tail_rows(_roster(spark, d), ["row_no"], n).select("position", "row_no", "label", "name")


def largest_values_query(spark, d, n: int = 3):
    return largest_values(_roster(spark, d), "height", "row_no", n).select("position", "row_no", "label", "height")


def roster_grade_report_query(spark, d):
    return grade_report(_roster(spark, d))


def describe_numeric_query(spark, d):
    return summarize.describe_numeric(_roster(spark, d), NUMERIC)


def describe_numeric_approx_query(spark, d):
    return summarize.describe_numeric(_roster(spark, d), NUMERIC, approx_accuracy=100_000)


def row_ordinal_query(spark, d, offset: int = 0):
    return with_ordinal(_roster(spark, d), [F.col("row_no")], name="ordinal", offset=offset).select(
        "row_no", "label", "ordinal"
    )


def group_rows_query(spark, d, school: str = "해고"):
    """All rows of one school, as stored."""
    return select.group_rows(_roster(spark, d), "school", school)


def drop_rows_by_label_query(spark, d, label: str = "4번"):
    """The roster without one applicant, however often entered."""
    return select.drop_rows_by_label(_roster(spark, d), "label", [label])


def renumbered_roster_query(spark, d):
    """The applicant numbers as row labels, then replaced by a position from 0 in sheet order; the numbers
    stay as a column."""
    labelled = select.set_label(_roster(spark, d), "label", "applicant")
    return reset_label(labelled, ["row_no"]).select("index", "applicant", "row_no", "name")


def rows_by_label_query(spark, d, labels=("1번", "3번", "5번", "999999999999번"), strict: bool = False):
    out = select.rows_by_label(_roster(spark, d), "label", list(labels), strict=strict)
    return out.select(F.col("request_pos").cast("int"), "row_no", "label", "name", "school", "points")


def rows_by_label_range_query(spark, d, start: str = "100번", end: str = "250번"):
    return select.rows_by_label_range(_roster(spark, d), "label", "row_no", start, end).select("row_no", "label", "name")


def rows_by_slice_query(spark, d, start: int = 1000, stop: int | None = 1010, positions=(0, 2)):
    out = select.rows_by_position(_roster(spark, d), [F.col("row_no")], list(positions), start, stop)
    return out.select("position", "row_no", "label", "name")


def filter_compare_query(spark, d):
    return select.filter_compare(_roster(spark, d), "height", ">=", 185, ["row_no", "label", "school", "height"])


def filter_negated_query(spark, d):
    return select.filter_negated(_roster(spark, d), "height", ">=", 185).select("row_no", "label", "height")


def filter_and_or_query(spark, d):
    return filter_and_or(_roster(spark, d))


def filter_in_query(spark, d):
    return select.filter_in(_roster(spark, d), "position", ["pf", "c"], ignore_case=True).select("row_no", "position")


def text_match_filters_query(spark, d):
    return text_match_filters(_roster(spark, d))


def drop_low_scorers_query(spark, d):
    return drop_low_scorers(_roster(spark, d))


def profile_columns_query(spark, d):
    p = summarize.profile_columns(_roster(spark, d))
    return p.select(F.col("position").cast("int"), "column_name", "data_type", "non_null", "rows",
                    F.col("columns").cast("int"))


def column_stats_query(spark, d):
    return summarize.column_stats(_roster(spark, d), ["height", "points", "blocks", "school"])


def distinct_first_seen_query(spark, d):
    out = summarize.distinct_first_seen(_roster(spark, d), "school", "row_no")
    return out.select("seen_pos", "school", "first_row_no")


def group_means_query(spark, d):
    return grouped_means(_roster(spark, d))


def group_sum_query(spark, d):
    return summarize.group_sum(_roster(spark, d), ["school", "grade"], SCORES)


def group_size_query(spark, d):
    return summarize.group_size(_roster(spark, d), "school")


def group_count_present_query(spark, d):
    return summarize.group_count_present(_roster(spark, d), "school", ["height", "position", "points", "blocks"])


def group_value_counts_query(spark, d):
    return summarize.group_value_counts(_roster(spark, d), "school", "position")


def group_value_shares_query(spark, d):
    return summarize.group_value_shares(_roster(spark, d), "school", "grade")


def text_case_query(spark, d):
    r = _roster(spark, d)
    return r.select("row_no", text.lower("position").alias("lower"), text.upper("position").alias("upper"),
                    text.capitalize("position").alias("capitalized"))


def text_append_query(spark, d):
    r = _roster(spark, d)
    return r.select("row_no", text.append_text("school", SCHOOL_SUFFIX).alias("school_suffixed"),
                    text.number_with_unit("height", "cm").alias("height_cm"))


def series_table_query(spark, d):
    return charts.series_table(_roster(spark, d), "label", SCORES, [F.col("row_no")]).select(
        "x_pos", "x", F.col("series_no").cast("int"), "series", "y"
    )


def stacked_series_query(spark, d):
    out = charts.stacked_series(_roster(spark, d), "row_no", ["points", "rebounds", "blocks"])
    return out.select("row_no", F.col("series_no").cast("int"), "series", "bottom", "top")


def grouped_series_query(spark, d):
    return school_series(_roster(spark, d)).select("school_pos", "school", F.col("series_no").cast("int"), "x", "y")


def share_of_total_query(spark, d):
    return school_shares(_roster(spark, d))


def share_labels_query(spark, d):
    return charts.share_labels(school_shares(_roster(spark, d))).select("slice", "school", "label")


def bubble_table_query(spark, d):
    return charts.bubble_table(_roster(spark, d), "row_no", "height", "points", "grade", 500)


def cell_lookup_query(spark, d):
    return cell_lookup(_roster(spark, d))


def apply_user_function_query(spark, d):
    """A caller's functions on every value: a height label and the applicant number
    split into (number, suffix); missing values reach the functions as None."""
    from tidemart.functions.user import apply_multi_output, apply_scalar

    def height_label(h):
        return None if h is None else f"{int(h)}cm"

    def split_label(s):
        if s is None:
            return (None, None)
        digits = "".join(ch for ch in s if ch.isdigit())
        return (int(digits) if digits else None, s[len(digits):] if s.startswith(digits) else s)

    height_udf = apply_scalar(height_label, "string")
    label_udf = apply_multi_output(split_label, "label_number long, label_suffix string")
    r = _roster(spark, d)
    return r.select("row_no", height_udf("height").alias("height_cm"), label_udf("label").alias("out")).select(
        "row_no", "height_cm", "out.*"
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over player_scores (DuckDB dialect).
# ---------------------------------------------------------------------------

_TOP_SCHOOL = ("(SELECT school FROM player_scores WHERE school IS NOT NULL GROUP BY school "
               "ORDER BY count(*) DESC, school LIMIT 1)")

GROUP_ROWS_SQL = "SELECT * FROM player_scores WHERE school = '해고'"
DROP_ROWS_BY_LABEL_SQL = "SELECT * FROM player_scores WHERE label IS DISTINCT FROM '4번'"
RENUMBERED_ROSTER_SQL = """
SELECT row_number() OVER (ORDER BY row_no) - 1 AS "index", label AS applicant, row_no, name FROM player_scores"""
COLUMN_RESHAPE_SQL = """
SELECT grade, name AS player, school, height, CAST(NULL AS VARCHAR) AS note, CAST(2025 AS BIGINT) AS season
FROM player_scores"""
ROSTER_FILL_MISSING_SQL = """
SELECT row_no, coalesce(school, '미정') AS school_all, coalesce(position, '미정') AS position_all,
       coalesce(blocks, 0) AS blocks_zero, coalesce(CAST(height AS VARCHAR), '미측정') AS height_text,
       coalesce(points, rebounds + assists + steals) AS points_or_total
FROM player_scores"""
DROP_MISSING_ROWS_SQL = """
SELECT row_no, label FROM player_scores
WHERE name IS NOT NULL AND school IS NOT NULL AND height IS NOT NULL AND position IS NOT NULL
  AND points IS NOT NULL AND rebounds IS NOT NULL AND assists IS NOT NULL AND steals IS NOT NULL
  AND blocks IS NOT NULL AND grade IS NOT NULL"""
DROP_SPARSE_COLUMNS_SQL = """
WITH n AS (SELECT count(*) AS rows FROM player_scores),
c AS (
  UNPIVOT (SELECT count(*) - count(row_no) AS row_no, count(*) - count(label) AS label,
                  count(*) - count(name) AS name, count(*) - count(school) AS school,
                  count(*) - count(height) AS height, count(*) - count(position) AS position,
                  count(*) - count(points) AS points, count(*) - count(rebounds) AS rebounds,
                  count(*) - count(assists) AS assists, count(*) - count(steals) AS steals,
                  count(*) - count(blocks) AS blocks, count(*) - count(grade) AS grade FROM player_scores)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT CAST(list_position(['row_no','label','name','school','height','position','points','rebounds','assists',
                           'steals','blocks','grade'], column_name) AS INTEGER) AS position,
       column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS kept_any, null_count < rows AS kept_all
FROM c, n"""
REPLACE_VALUES_SQL = f"""
SELECT row_no,
       CASE WHEN school = {_TOP_SCHOOL} THEN '통합고' ELSE school END AS school,
       CASE position WHEN 'pg' THEN 'PG' WHEN 'c' THEN 'C' ELSE position END AS position,
       CASE WHEN rebounds = 0 THEN 1 ELSE rebounds END AS rebounds
FROM player_scores"""
PASS_FAIL_GRADING_SQL = """
SELECT row_no, points + rebounds + assists + steals + blocks AS total,
       CASE WHEN points + rebounds + assists + steals + blocks > 100 THEN 'Pass' ELSE 'Fail' END AS result
FROM player_scores"""
SORT_SINGLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY height DESC NULLS LAST, row_no) AS BIGINT) AS position, row_no, height
FROM player_scores"""
SORT_MULTI_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rebounds ASC NULLS LAST, points DESC NULLS LAST, row_no) AS BIGINT) AS position,
       row_no, rebounds, points
FROM player_scores"""
SORT_BY_LABEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY label DESC, row_no) AS BIGINT) AS position, row_no, label FROM player_scores"""
HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS position, row_no, label, name
FROM player_scores ORDER BY row_no LIMIT 5"""
TAIL_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS position, row_no, label, name
FROM (SELECT * FROM player_scores ORDER BY row_no DESC LIMIT 5)"""
LARGEST_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY height DESC, row_no) AS BIGINT) AS position, row_no, label, height
FROM player_scores WHERE height IS NOT NULL ORDER BY height DESC, row_no LIMIT 3"""
ROSTER_GRADE_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(height) ASC NULLS LAST, grade) AS BIGINT) AS position, grade,
       count(*) AS rows, avg(height) AS mean_height, avg(points) AS mean_points
FROM player_scores GROUP BY grade"""
DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM player_scores"""
    for c in NUMERIC
)
ROW_ORDINAL_SQL = """
SELECT row_no, label, CAST(row_number() OVER (ORDER BY row_no) - 1 AS BIGINT) AS ordinal FROM player_scores"""
ROWS_BY_LABEL_SQL = """
SELECT CAST(r.pos AS INTEGER) AS request_pos, p.row_no, p.label, p.name, p.school, p.points
FROM player_scores p JOIN (VALUES (0, '1번'), (1, '3번'), (2, '5번'), (3, '999999999999번')) AS r(pos, lab)
  ON p.label = r.lab"""
ROWS_BY_LABEL_RANGE_SQL = """
SELECT row_no, label, name FROM player_scores
WHERE row_no BETWEEN (SELECT min(row_no) FROM player_scores WHERE label = '100번')
                 AND (SELECT min(row_no) FROM player_scores WHERE label = '250번')"""
ROWS_BY_SLICE_SQL = """
SELECT pos AS position, row_no, label, name
FROM (SELECT *, CAST(row_number() OVER (ORDER BY row_no) - 1 AS BIGINT) AS pos FROM player_scores)
WHERE pos IN (0, 2) OR (pos >= 1000 AND pos < 1010)"""
FILTER_COMPARE_SQL = "SELECT row_no, label, school, height FROM player_scores WHERE height >= 185"
FILTER_NEGATED_SQL = "SELECT row_no, label, height FROM player_scores WHERE NOT coalesce(height >= 185, false)"
FILTER_AND_OR_SQL = f"""
SELECT row_no, both_, either FROM (
  SELECT row_no, coalesce(height >= 185 AND school = {_TOP_SCHOOL}, false) AS both_,
         coalesce(height > 185 OR assists >= 7, false) AS either FROM player_scores)
WHERE both_ OR either"""
FILTER_IN_SQL = "SELECT row_no, position FROM player_scores WHERE lower(position) IN ('pf', 'c')"
TEXT_MATCH_FILTERS_SQL = """
SELECT * FROM (
  SELECT row_no, name, position, coalesce(starts_with(name, '송'), false) AS starts,
         coalesce(regexp_matches(position, 'P'), false) AS contains FROM player_scores)
WHERE starts OR contains"""
DROP_LOW_SCORERS_SQL = """
SELECT row_no, label, points FROM player_scores
WHERE label NOT IN (SELECT label FROM player_scores WHERE points < 50)"""
PROFILE_COLUMNS_SQL = """
WITH c AS (
  UNPIVOT (SELECT count(row_no) AS row_no, count(label) AS label, count(name) AS name, count(school) AS school,
                  count(height) AS height, count(position) AS position, count(points) AS points,
                  count(rebounds) AS rebounds, count(assists) AS assists, count(steals) AS steals,
                  count(blocks) AS blocks, count(grade) AS grade FROM player_scores)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT CAST(list_position(['row_no','label','name','school','height','position','points','rebounds','assists',
                           'steals','blocks','grade'], column_name) AS INTEGER) AS position,
       column_name,
       CASE WHEN column_name IN ('label', 'name', 'school', 'position') THEN 'string' ELSE 'bigint' END AS data_type,
       CAST(non_null AS BIGINT) AS non_null, (SELECT count(*) FROM player_scores) AS rows, 12 AS columns
FROM c"""
COLUMN_STATS_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{c}' AS column_name, CAST(min({c}) AS VARCHAR) AS min, CAST(max({c}) AS VARCHAR) AS max,
       avg({c}) AS mean, CAST(coalesce(sum({c}), 0) AS BIGINT) AS sum, count({c}) AS non_null,
       count(DISTINCT {c}) AS distinct FROM player_scores"""
        for c in ["height", "points", "blocks"]
    ]
    + ["""SELECT 'school', min(school), max(school), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), count(school),
       count(DISTINCT school) FROM player_scores"""]
)
DISTINCT_FIRST_SEEN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY min(row_no)) - 1 AS BIGINT) AS seen_pos, school, min(row_no) AS first_row_no
FROM player_scores GROUP BY school"""
GROUP_MEANS_SQL = """
SELECT school, grade, avg(height) AS height, avg(points) AS points, avg(rebounds) AS rebounds,
       avg(assists) AS assists, avg(steals) AS steals, avg(blocks) AS blocks
FROM player_scores WHERE school IS NOT NULL GROUP BY school, grade
UNION ALL
SELECT school, NULL, avg(height), avg(points), avg(rebounds), avg(assists), avg(steals), avg(blocks)
FROM player_scores WHERE school IS NOT NULL GROUP BY school"""
GROUP_SUM_SQL = """
SELECT school, grade, CAST(coalesce(sum(points), 0) AS BIGINT) AS points,
       CAST(coalesce(sum(rebounds), 0) AS BIGINT) AS rebounds, CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
       CAST(coalesce(sum(steals), 0) AS BIGINT) AS steals, CAST(coalesce(sum(blocks), 0) AS BIGINT) AS blocks
FROM player_scores WHERE school IS NOT NULL GROUP BY school, grade"""
GROUP_SIZE_SQL = """
SELECT school, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, school) = 1 AS is_largest
FROM player_scores WHERE school IS NOT NULL GROUP BY school"""
GROUP_COUNT_PRESENT_SQL = """
SELECT school, count(height) AS height, count(position) AS position, count(points) AS points, count(blocks) AS blocks
FROM player_scores WHERE school IS NOT NULL GROUP BY school"""
GROUP_VALUE_COUNTS_SQL = """
SELECT school, position, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY school ORDER BY count(*) DESC, position) AS BIGINT) AS rank_in_school
FROM player_scores WHERE school IS NOT NULL AND position IS NOT NULL GROUP BY school, position"""
GROUP_VALUE_SHARES_SQL = """
SELECT school, grade, count(*) / sum(count(*)) OVER (PARTITION BY school) AS share
FROM player_scores WHERE school IS NOT NULL GROUP BY school, grade"""
TEXT_CASE_SQL = """
SELECT row_no, lower(position) AS lower, upper(position) AS upper,
       upper(left(position, 1)) || lower(substr(position, 2)) AS capitalized
FROM player_scores"""
TEXT_APPEND_SQL = """
SELECT row_no, school || '등학교' AS school_suffixed, CAST(height AS VARCHAR) || 'cm' AS height_cm FROM player_scores"""
SERIES_TABLE_SQL = """
WITH r AS (SELECT *, CAST(row_number() OVER (ORDER BY row_no) - 1 AS BIGINT) AS x_pos FROM player_scores)
SELECT x_pos, label AS x, 0 AS series_no, 'points' AS series, points AS y FROM r
UNION ALL SELECT x_pos, label, 1, 'rebounds', rebounds FROM r
UNION ALL SELECT x_pos, label, 2, 'assists', assists FROM r
UNION ALL SELECT x_pos, label, 3, 'steals', steals FROM r
UNION ALL SELECT x_pos, label, 4, 'blocks', blocks FROM r"""
STACKED_SERIES_SQL = """
SELECT row_no, 0 AS series_no, 'points' AS series, CAST(0 AS BIGINT) AS bottom, coalesce(points, 0) AS top
FROM player_scores
UNION ALL SELECT row_no, 1, 'rebounds', coalesce(points, 0), coalesce(points, 0) + coalesce(rebounds, 0)
FROM player_scores
UNION ALL SELECT row_no, 2, 'blocks', coalesce(points, 0) + coalesce(rebounds, 0),
                 coalesce(points, 0) + coalesce(rebounds, 0) + coalesce(blocks, 0)
FROM player_scores"""
GROUPED_SERIES_SQL = """
WITH m AS (SELECT school, avg(points) AS p, avg(rebounds) AS r, avg(assists) AS a
           FROM player_scores WHERE school IS NOT NULL GROUP BY school),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY school) - 1 AS BIGINT) AS school_pos FROM m)
SELECT school_pos, school, 0 AS series_no, school_pos - 0.25 AS x, p AS y FROM n
UNION ALL SELECT school_pos, school, 1, school_pos + 0.0, r FROM n
UNION ALL SELECT school_pos, school, 2, school_pos + 0.25, a FROM n"""
SHARE_OF_TOTAL_SQL = """
WITH c AS (SELECT school, count(*) AS rows FROM player_scores WHERE school IS NOT NULL GROUP BY school),
p AS (SELECT school, rows, 100 * CAST(rows AS DOUBLE) / sum(rows) OVER () AS percent FROM c)
SELECT CAST(row_number() OVER (ORDER BY school) - 1 AS BIGINT) AS slice, school, rows, percent,
       sum(percent) OVER (ORDER BY school ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM p"""
SHARE_LABELS_SQL = """
WITH c AS (SELECT school, count(*) AS rows FROM player_scores WHERE school IS NOT NULL GROUP BY school),
p AS (SELECT school, 100 * CAST(rows AS DOUBLE) / sum(rows) OVER () AS percent FROM c)
SELECT CAST(row_number() OVER (ORDER BY school) - 1 AS BIGINT) AS slice, school,
       CASE WHEN percent >= 10 THEN ' ' || printf('%.0f', round_even(percent, 0)) || '%' ELSE '' END AS label
FROM p"""
BUBBLE_TABLE_SQL = """
WITH k AS (SELECT * FROM player_scores WHERE height IS NOT NULL AND points IS NOT NULL)
SELECT row_no, height AS x, points AS y, grade * 500 AS size,
       CAST(grade - (SELECT min(grade) FROM k) AS DOUBLE)
         / nullif((SELECT max(grade) FROM k) - (SELECT min(grade) FROM k), 0) AS colour
FROM k"""
CELL_LOOKUP_SQL = """
SELECT 'by_label' AS kind, row_no, CAST(points AS VARCHAR) AS value FROM player_scores WHERE label = '7번'
UNION ALL
SELECT * FROM (SELECT 'by_position', row_no, name FROM player_scores ORDER BY row_no LIMIT 1 OFFSET 5)"""
