"""Jobs over plain text: word counts, top values of a field, field statistics.

Lines are split on a literal separator (regex-escaped), keeping empty
pieces; a field is taken by its 0-based position with no trimming.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.functions import columns as C
from flowdeck.operators.ranking import global_rank, top_n
from flowdeck.session import run_folder
from flowdeck.sinks.files import write_text_lines
from flowdeck.sinks.messages import land_messages
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table

log = logging.getLogger(__name__)

# A whole number and a plain decimal number, as SQL literals for the reference
# SQL below and as the Java pattern the jobs use.
INTEGER_SQL = "'[+-]?[0-9]+'"
DECIMAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def scale_values(df: DataFrame, column: str, factor: int = 2) -> DataFrame:
    """Multiply a numeric column by a constant, row by row."""
    return df.withColumn(column, F.col(column) * factor)


def pair_with_one(df: DataFrame, column: str) -> DataFrame:
    """``x`` becomes ``(x, 1)``: the usual first step of a keyed count."""
    return df.select(column, F.lit(1).alias("one"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key (a null key is a group), partial counts then final."""
    return df.groupBy(*keys).count()


def words(lines: DataFrame) -> DataFrame:
    """One row per token of ``value`` split on single spaces (empties kept)."""
    return lines.select(F.explode(C.tokens("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, count`` over all lines."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
GROUP BY 1
"""


def ranked_word_counts(lines: DataFrame) -> DataFrame:
    """Every word with its 1-based rank: count descending, then word ascending."""
    ranked = global_rank(word_count(lines), [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "count")


RANKED_WORD_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
FROM ({WORD_COUNT_SQL})
"""


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-empty words, lower-cased."""
    counts = (words(lines).where(F.col("word") != "").select(F.lower("word").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return top_n(counts, [F.col("count").desc(), F.col("word").asc()], n).select("rank", "word", "count")


TOP_WORDS_SQL = """
WITH counts AS (
    SELECT lower(w) AS word, count(*) AS count
    FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
    WHERE w <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
"""


def field_values(lines: DataFrame, sep: str, index: int) -> DataFrame:
    """``field`` at ``index`` of each line, and whether the line had it."""
    parts = C.split_exact("value", sep)
    return lines.select(F.get(parts, index).alias("field"), (F.size(parts) > index).alias("present"))


def top_field_values(lines: DataFrame, sep: str = "\t", index: int = 5, n: int = 5,
                     staged: bool = False) -> tuple[DataFrame, DataFrame]:
    """The ``n`` most frequent values of one field, and the count of short lines.

    Returns ``(top, skipped)``; ``skipped`` is a one-row frame. Both come
    from one grouped count, in which short lines form their own group; with
    ``staged`` that count is written once to the work folder, so reading
    both results scans the input once.
    """
    counts = field_values(lines, sep, index).groupBy("present", "field").agg(F.count(F.lit(1)).alias("count"))
    if staged:
        counts = stage(counts, "field_counts")
    top = top_n(counts.where("present").select(F.col("field").alias("value"), "count"),
                [F.col("count").desc(), F.col("value").asc()], n).select("rank", "value", "count")
    skipped = counts.where(~F.col("present")).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("skipped"))
    return top, skipped


TOP_FIELD_VALUES_SQL = """
WITH counts AS (
    SELECT string_split(value, chr(9))[6] AS value, count(*) AS count
    FROM order_lines WHERE len(string_split(value, chr(9))) >= 6 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count
FROM counts ORDER BY count DESC, value LIMIT 5
"""


def field_stats(lines: DataFrame, sep: str = " ", index: int = 1) -> DataFrame:
    """Total, count and mean of an integer field, plus the lines skipped.

    A line without the field or with a non-integer value is skipped; with no
    usable line the result is ``(null, 0, null)``.
    """
    value = C.whole_number(C.field_at("value", sep, index))
    return lines.select(value.alias("v")).agg(
        F.sum("v").alias("total"), F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.count_if(F.col("v").isNull()).alias("skipped"))


FIELD_STATS_SQL = f"""
WITH v AS (
    SELECT CASE WHEN regexp_full_match(string_split(value, ' ')[2], {INTEGER_SQL})
                THEN CAST(string_split(value, ' ')[2] AS BIGINT) END AS age
    FROM age_lines
)
SELECT CAST(sum(age) AS BIGINT) AS total, count(age) AS count, avg(age) AS mean FROM v
"""


def scaled_field(lines: DataFrame, sep: str = " ", index: int = 1, factor: int = 2) -> DataFrame:
    """Each line whose field is an integer, with that integer times ``factor``."""
    value = C.whole_number(C.field_at("value", sep, index))
    return lines.select(F.col("value").alias("line"), (value * factor).alias("scaled")) \
        .where(F.col("scaled").isNotNull())


SCALE_VALUES_SQL = f"""
SELECT value AS line, CAST(string_split(value, ' ')[2] AS BIGINT) * 2 AS scaled
FROM age_lines WHERE regexp_full_match(string_split(value, ' ')[2], {INTEGER_SQL})
"""


def age_stats_by_occupation(lines: DataFrame) -> DataFrame:
    """Per (occupation, gender): people and their mean, smallest and largest age."""
    parts = C.split_exact("value", " ")
    age = C.whole_number(F.get(parts, 1))
    return (lines.select(age.alias("age"), F.get(parts, 2).alias("gender"), F.get(parts, 3).alias("occupation"),
                         F.size(parts).alias("n"))
            .where((F.col("n") >= 4) & F.col("age").isNotNull())
            .groupBy("occupation", "gender")
            .agg(F.count(F.lit(1)).alias("people"), F.avg("age").alias("mean_age"),
                 F.min("age").alias("min_age"), F.max("age").alias("max_age")))


AGE_STATS_BY_OCCUPATION_SQL = f"""
WITH p AS (SELECT string_split(value, ' ') AS f FROM age_lines)
SELECT f[4] AS occupation, f[3] AS gender, count(*) AS people, avg(CAST(f[2] AS BIGINT)) AS mean_age,
       min(CAST(f[2] AS BIGINT)) AS min_age, max(CAST(f[2] AS BIGINT)) AS max_age
FROM p WHERE len(f) >= 4 AND regexp_full_match(f[2], {INTEGER_SQL})
GROUP BY 1, 2
"""


def product_sales_by_zone(lines: DataFrame) -> DataFrame:
    """Per (zone, product) of a tab-separated order export: orders and revenue."""
    parts = C.split_exact("value", "\t")
    price_text = F.get(parts, 6)
    price = F.when(price_text.rlike(DECIMAL_PATTERN), price_text.try_cast("decimal(18,2)"))
    return (lines.select(F.get(parts, 3).alias("zone"), F.get(parts, 5).alias("product"),
                         price.alias("price"), F.size(parts).alias("n"))
            .where((F.col("n") >= 7) & F.col("price").isNotNull())
            .groupBy("zone", "product")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue")))


PRODUCT_SALES_BY_ZONE_SQL = f"""
WITH p AS (SELECT string_split(value, chr(9)) AS f FROM order_lines)
SELECT f[4] AS zone, f[6] AS product, count(*) AS orders,
       CAST(sum(CAST(f[7] AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS revenue
FROM p WHERE len(f) >= 7 AND regexp_full_match(f[7], {DECIMAL_SQL})
GROUP BY 1, 2
"""


# ---- jobs over a folder of landed tables ---------------------------------------


def word_count_job(spark: SparkSession, folder: str, output: str | None = None, show: int = 20) -> DataFrame:
    """Count words of the folder's text lines; print a preview and save ``word:count`` lines.

    The counts are computed once into the work folder; the text lines are
    then written to ``output``, failing if it already exists (nothing is
    written there in that case), and the counts are returned.
    """
    target = output or run_folder(spark, "text/word_count")
    saved = stage(word_count(read_table(spark, folder, "text_lines")), "word_count")
    write_text_lines(saved.select(C.key_count_line("word", "count").alias("value")), target)
    saved.show(show, truncate=False)
    return saved


def ranked_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words of the folder's text lines."""
    return ranked_word_counts(read_table(spark, folder, "text_lines"))


def top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words, case-folded."""
    return top_words(read_table(spark, folder, "text_lines"))


def top_field_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top five product ids of the order export; logs the short lines skipped."""
    top, skipped = top_field_values(read_table(spark, folder, "order_lines"), staged=True)
    log.warning("top_field_values: %d short lines skipped", skipped.first()[0])
    return top


def field_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Age total, count and mean of the survey lines; logs the lines skipped."""
    stats = field_stats(read_table(spark, folder, "age_lines")).first()
    log.warning("field_stats: %d lines skipped", stats["skipped"])
    return spark.createDataFrame([(stats["total"], stats["count"], stats["mean"])],
                                 "total bigint, count bigint, mean double")


def scale_values_job(spark: SparkSession, folder: str, factor: int = 2) -> DataFrame:
    """Survey lines with their age multiplied by ``factor``."""
    return scaled_field(read_table(spark, folder, "age_lines"), factor=factor)


def age_stats_by_occupation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Survey respondents and ages per occupation and gender."""
    return age_stats_by_occupation(read_table(spark, folder, "age_lines"))


def product_sales_by_zone_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per zone and product of the order export."""
    return product_sales_by_zone(read_table(spark, folder, "order_lines"))


def publish_text_lines(lines: DataFrame, topic: str) -> DataFrame:
    """Each line as a keyless message of ``topic``: ``key, value, topic``."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                        F.lit(topic).alias("topic"))


PUBLISH_TEXT_LINES_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value, 'lines' AS topic FROM text_lines
"""


def publish_text_lines_job(spark: SparkSession, folder: str, topic: str = "lines",
                           landing: str | None = None) -> DataFrame:
    """Publish the folder's text lines to ``topic`` (a landing folder here); return them."""
    target = landing or run_folder(spark, "topics")
    return land_messages(publish_text_lines(read_table(spark, folder, "text_lines"), topic), target)
