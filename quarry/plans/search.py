"""Search-log jobs: the most searched keyword per month and half-hour slot, and search sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import keywords
from quarry.functions.time import half_hour, parse_minute_stamp
from quarry.operators.ranking import best_per_group
from quarry.session import new_run_dir
from quarry.sources.catalog import point_to
from quarry.sources.delimited import write_delimited
from quarry.sources.tables import read_table, write_parquet

SLOT = ("month", "hour", "half")


def keyword_slot_counts(searches: DataFrame) -> DataFrame:
    """Searches per (month of year, hour, half hour, keyword); repeats each count.

    Rows without keywords or with a stamp that is not a real
    ``dd_MM_yyyy_HH_mm`` minute are left out; years are merged.
    """
    stamped = (searches.where(F.col("keywords").isNotNull())
               .select(parse_minute_stamp(F.col("searched_at")).alias("ts"), "keywords")
               .where(F.col("ts").isNotNull()))
    words = stamped.select(F.month("ts").alias("month"), F.hour("ts").alias("hour"),
                           half_hour(F.col("ts")).alias("half"),
                           F.explode(keywords(F.col("keywords"))).alias("keyword"))
    return words.groupBy(*SLOT, "keyword").agg(F.count(F.lit(1)).alias("searches"))


def search_log_ingest(spark: SparkSession, log_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load space-separated log files into typed searches with keyword lists.

    A line holds a minute stamp, an address and ``+``-joined keywords; spaces
    at its end are ignored.  Lines with other fields, an empty one or an
    impossible stamp go to ``quarantine`` as written.
    """
    lines = spark.read.text(log_dir)
    fields = F.split(F.regexp_replace("value", r" +\z", ""), " ", -1)
    parsed = lines.select("value", fields.alias("f")).select(
        "value", parse_minute_stamp(F.get("f", F.lit(0))).alias("searched_at"), F.get("f", F.lit(1)).alias("ip"),
        keywords(F.get("f", F.lit(2))).alias("keywords"),
        ((F.size("f") == 3) & ~F.array_contains("f", "")).alias("whole"))
    valid = F.col("whole") & F.col("searched_at").isNotNull()
    run = new_run_dir(spark, "search_log_ingest", out_dir)
    write_parquet(parsed.where(~valid).select(F.col("value").alias("line")), f"{run}/quarantine")
    return write_parquet(parsed.where(valid).select("searched_at", "ip", "keywords"), f"{run}/searches")


def top_keyword_by_slot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The most searched keyword of each slot (ties to the first keyword by code point).

    Written as one text line per slot (``month hour half keyword searches``,
    tab-separated) next to the table; ``top_keyword_by_slot_lines`` shows those of the
    newest run.  Returns the table.
    """
    counts = keyword_slot_counts(read_table(spark, data_dir, "searches"))
    best = best_per_group(counts, SLOT, [-F.col("searches"), F.col("keyword")], ["keyword", "searches"])
    result = best.select(*[F.col(c).cast("int").alias(c) for c in SLOT], "keyword",
                         F.col("searches").cast("bigint").alias("searches"))
    run = new_run_dir(spark, "top_keyword_by_slot", out_dir)
    stored = write_parquet(result, f"{run}/table")
    write_delimited(stored, f"{run}/text", sep="\t")
    point_to(spark, "top_keyword_by_slot_lines", f"{run}/text", "text")
    return stored


def search_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each address's searches grouped into sessions, with the distinct keywords searched for.

    A session goes on while the next search comes at most ``gap_minutes`` later.  Searches without a real
    minute stamp are left out.  The searches of one address and minute are merged first, so even an address
    that sends most searches brings no more rows to its sessions than there are minutes.
    """
    stamped = (read_table(spark, data_dir, "searches")
               .select("ip", parse_minute_stamp(F.col("searched_at")).alias("minute"), keywords(F.col("keywords")).alias("words"))
               .where(F.col("minute").isNotNull()))
    distinct_words = F.array_sort(F.array_distinct(F.flatten(F.collect_set("words"))))
    minutes = stamped.groupBy("ip", "minute").agg(F.count(F.lit(1)).alias("n"), distinct_words.alias("words"))
    # Stamps are whole minutes; the extra second lets a search join that comes exactly at the gap's end.
    session = F.session_window("minute", f"{gap_minutes * 60 + 1} seconds")
    return (minutes.groupBy("ip", session.alias("session"))
            .agg(F.min("minute").alias("started_at"), F.max("minute").alias("ended_at"),
                 F.sum("n").cast("bigint").alias("searches"), distinct_words.alias("keywords")).drop("session"))


SEARCH_SESSIONS_SQL = r"""
WITH s AS (SELECT ip, try_strptime(searched_at, '%d_%m_%Y_%H_%M') AS minute, keywords FROM searches
           WHERE regexp_full_match(searched_at, '[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}')
             AND try_strptime(searched_at, '%d_%m_%Y_%H_%M') IS NOT NULL),
opened AS (SELECT *, coalesce(minute - lag(minute) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM s
           WINDOW w AS (PARTITION BY ip ORDER BY minute)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY minute) AS session FROM opened)
SELECT ip, min(minute) AS started_at, max(minute) AS ended_at, count(*) AS searches,
       list_sort(list_distinct(list_filter(flatten(list(string_split(coalesce(keywords, ''), '+'))), lambda w: w <> '')))
         AS keywords
FROM numbered GROUP BY ip, session
"""


TOP_KEYWORD_BY_SLOT_SQL = """
WITH s AS (SELECT strptime(searched_at, '%d_%m_%Y_%H_%M') AS ts, keywords FROM searches
           WHERE keywords IS NOT NULL
             AND regexp_full_match(searched_at, '[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}')
             AND try_strptime(searched_at, '%d_%m_%Y_%H_%M') IS NOT NULL),
w AS (SELECT CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour,
             CAST(CASE WHEN minute(ts) >= 30 THEN 1 ELSE 0 END AS INTEGER) AS half,
             unnest(string_split(keywords, '+')) AS keyword FROM s),
c AS (SELECT month, hour, half, keyword, count(*) AS searches FROM w WHERE keyword <> '' GROUP BY ALL)
SELECT month, hour, half, keyword, searches FROM (
  SELECT *, row_number() OVER (PARTITION BY month, hour, half ORDER BY searches DESC, keyword) AS rn FROM c)
WHERE rn = 1
"""
