"""Tag line jobs: tokenising comma-separated lines and counting tag occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import trimmed
from eventide.operators.scans import block_of, blocked_running
from eventide.sources.tables import read_table


def tokens(lines: DataFrame) -> DataFrame:
    """One row per kept token: ``line_no, position, token``; tokens are trimmed, empty ones dropped."""
    kept = F.filter(F.transform(F.split(F.col("value"), ",", -1), trimmed), lambda x: F.length(x) > 0)
    return lines.select("line_no", F.posexplode(kept).alias("_p", "token")) \
        .select("line_no", (F.col("_p") + 1).alias("position"), "token")


def token_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each comma-separated tag line expanded to one row per tag."""
    return tokens(read_table(spark, tables, "word_lines"))


TOKEN_ROWS_SQL = """
WITH t AS (SELECT line_no, list_filter(list_transform(string_split(value, ','), lambda x: trim(x)), lambda x: x <> '') AS k
           FROM word_lines)
SELECT line_no, i::INTEGER AS position, k[i] AS token FROM t, range(1, len(k) + 1) r(i)
"""


def token_count_windows(spark: SparkSession, tables: str, every: int = 5, size: int = 10,
                        block_lines: int = 1 << 20) -> DataFrame:
    """At every ``every``-th occurrence of a tag, how many of its last ``size`` occurrences exist.

    The occurrence number is a blocked running count over line-number ranges, so a frequent tag
    is counted in parallel blocks.
    """
    t = tokens(read_table(spark, tables, "word_lines"))
    t = t.withColumn("_blk", block_of(F.col("line_no"), 0, block_lines))
    occ = blocked_running(t, ["token"], [F.col("line_no"), F.col("position")], "_blk", F.lit(1).cast("long"), "occurrence")
    return occ.where(F.pmod(F.col("occurrence"), F.lit(every)) == 0) \
        .select("token", "occurrence", F.least(F.col("occurrence"), F.lit(size)).cast("long").alias("count"))


TOKEN_COUNT_WINDOWS_SQL = """
WITH t AS (SELECT line_no, list_filter(list_transform(string_split(value, ','), lambda x: trim(x)), lambda x: x <> '') AS k
           FROM word_lines),
r AS (SELECT k[i] AS token, row_number() OVER (PARTITION BY k[i] ORDER BY line_no, i) AS occurrence
      FROM t, range(1, len(k) + 1) r(i))
SELECT token, occurrence, least(occurrence, 10) AS count FROM r WHERE occurrence % 5 = 0
"""


def first_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The ``n`` lines with the smallest line numbers, unchanged."""
    return read_table(spark, tables, "word_lines").orderBy("line_no").limit(n)


FIRST_ROWS_SQL = "SELECT * FROM word_lines ORDER BY line_no LIMIT 5"
