"""Jobs over ``text_lines``: lines of text sent by producers, in arrival order.

Rows sharing a ``line_id`` are re-sent copies of one line.  Jobs that count
words count each line once; jobs that clean or filter rows keep every row.
Words are exact strings: case, accents and Unicode form all matter.

``word_count`` is the flagship job: a Structured Streaming query that drops
re-sent lines, splits at whitespace runs and keeps running counts in
checkpointed state.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import text
from rillet.operators import custom, layout, rows, sketches
from rillet.plans import literals
from rillet.operators.cumulative import running_sum
from rillet.session import new_run_dir, read_stored
from rillet.sinks.tables import ParquetTableSink
from rillet.sources.batches import fixed_batches
from rillet.sources.tables import read_table, stream_table, stream_text
from rillet.streaming import recovery
from rillet.streaming.daily import DAY, stream_days, utc_day
from rillet.streaming.runner import EPOCH, replace_partition, run_to_state, run_until_caught_up

LINE_COLUMNS = ["line_id", "line_no", "source", "line", "sent_at", "received_at"]

BLOCKED = literals.BLOCKED_SUBSTRING


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text row, copies included."""
    return read_table(spark, tables_dir, "text_lines")


def distinct_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One row per line_id: rows sharing a line_id are exact copies."""
    frame = lines(spark, tables_dir)
    if columns:
        frame = frame.select("line_id", *[c for c in columns if c != "line_id"])
    return rows.drop_copies(frame)


def streamed_lines(stream: DataFrame) -> DataFrame:
    """Re-sent copies dropped from a line stream; every line_id seen stays in the state store."""
    return stream.dropDuplicates(["line_id"])


# Words split at runs of space, tab, LF, VT, FF and CR, keeping empty edge pieces.
DUCK_WHITESPACE = "'[ \\t\\n\\x0B\\f\\r]+'"

WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(line, {DUCK_WHITESPACE})) AS word
  FROM (SELECT DISTINCT ON (line_id) line FROM text_lines) WHERE line IS NOT NULL
) GROUP BY word ORDER BY count DESC, word
"""


def word_counts_of(stream_or_table: DataFrame) -> DataFrame:
    """Occurrences per word of whitespace-separated pieces of the ``line`` column."""
    words = stream_or_table.select(F.explode(text.split_whitespace("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word frequencies over the text stream, most frequent first.

    Reads ``text_lines`` as a file stream with its declared schema, counts a
    re-sent line once, keeps the counts in checkpointed state (a rerun on the
    same ``run_dir`` resumes without loss or double counting) and publishes all
    counts, most frequent word first, after each micro-batch.  Returns the
    final counts in the same order.
    """
    run_dir = run_dir or new_run_dir(spark, "word_count")
    stream = stream_table(spark, tables_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    counts = word_counts_of(streamed_lines(stream).select("line"))
    most_frequent = [F.desc("count"), F.asc("word")]
    publish = lambda state, epoch: replace_partition(state.orderBy(*most_frequent), f"{run_dir}/published", EPOCH, epoch)
    return run_to_state(spark, counts, ["word"], run_dir, publish=publish).orderBy(*most_frequent)


def file_word_count(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Running word frequencies over the plain text files that arrive in ``folder``, most frequent first.

    A line ends at LF, CR LF or CR.  A rerun on the same ``run_dir`` adds the
    files that have arrived since.
    """
    run_dir = run_dir or new_run_dir(spark, "file_word_count")
    state = run_to_state(spark, word_counts_of(stream_text(spark, folder)), ["word"], run_dir)
    return state.orderBy(F.desc("count"), F.asc("word"))


LINE_BATCH_SIZE = 10


def batched_lines(spark: SparkSession, tables_dir: str, **numbering_options) -> DataFrame:
    """Distinct lines in batches of ten, in order of line_no."""
    distinct = distinct_lines(spark, tables_dir, "line_no", "line")
    return fixed_batches(distinct, ["line_no", "line_id"], LINE_BATCH_SIZE, **numbering_options)


LINE_BATCHES_SQL = """
SELECT *, CAST((row_number() OVER (ORDER BY line_no, line_id) - 1) // 10 AS BIGINT) AS batch_id
FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
"""

SPACE_WORDS_SQL = f"""
SELECT batch_id, word FROM (
  SELECT batch_id, unnest(string_split(line, ' ')) AS word FROM ({LINE_BATCHES_SQL}) WHERE line IS NOT NULL
) WHERE word <> ''
"""

WORD_COUNT_PER_BATCH_SQL = f"""
SELECT batch_id, word, COUNT(*) AS counts FROM ({SPACE_WORDS_SQL}) GROUP BY batch_id, word
"""


def batch_word_counts(batched: DataFrame, out: str = "counts") -> DataFrame:
    """Occurrences per (batch, word) of the non-empty single-space pieces."""
    words = batched.select("batch_id", F.explode(text.split_spaces("line")).alias("word"))
    return words.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias(out))


def word_count_per_batch_to_table(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, sink=None
) -> DataFrame:
    """Per-batch word counts written to a word-count table (word, counts, batch_id).

    Lines are streamed, and each new one is counted once.  A micro-batch that is
    delivered again replaces its counts, and a restart on the same ``run_dir``
    goes on with the lines that have arrived since.  A batch that spans two
    micro-batches has its counts added up when the table is read.
    """
    run_dir = run_dir or new_run_dir(spark, "word_count_per_batch_to_table")
    sink = sink or ParquetTableSink(f"{run_dir}/word_counts")

    def counted(lines: DataFrame, number: int) -> DataFrame:
        single = lines.select("line_no", "line_id", "line").distinct()
        batched = recovery.number_new_rows(single, number, run_dir, ["line_no", "line_id"], LINE_BATCH_SIZE)
        return batch_word_counts(batched).select("word", "counts", "batch_id")

    recovery.deliver(stream_table(spark, tables_dir, "text_lines"), counted, sink, run_dir)
    return sink.contents(spark).groupBy("batch_id", "word").agg(F.sum("counts").alias("counts"))


WORD_COUNT_RUNNING_CHANGES_SQL = f"""
SELECT batch_id, word, CAST(SUM(counts) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS count
FROM ({WORD_COUNT_PER_BATCH_SQL})
"""


def word_count_running_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each batch of ten lines, the running count of every word it touched.

    Per-batch counts are turned into running counts per word with a blocked
    running sum, so a very frequent word is spread over many tasks.
    """
    per_batch = batch_word_counts(batched_lines(spark, tables_dir))
    return running_sum(per_batch, "counts", "batch_id", "count", keys=["word"]).select(
        "batch_id", "word", "count"
    )


def word_count_changes(stream: DataFrame) -> DataFrame:
    """Running count per word of a line stream; in ``update`` mode each micro-batch emits the words it touched."""
    words = stream.select(DAY, F.explode(text.split_spaces("line")).alias("word"))
    return words.groupBy("word").agg(F.max(DAY).alias(DAY), F.count(F.lit(1)).alias("count"))


WORD_COUNT_CHANGES_DAILY_SQL = """
WITH words AS (
  SELECT CAST(received_at AS DATE) AS day, unnest(string_split(line, ' ')) AS word
  FROM (SELECT DISTINCT ON (line_id) * FROM text_lines) WHERE line IS NOT NULL),
counts AS (SELECT day, word, COUNT(*) AS n FROM words WHERE word <> '' GROUP BY day, word)
SELECT day, word, CAST(SUM(n) OVER (PARTITION BY word ORDER BY day) AS BIGINT) AS count FROM counts
"""


def word_count_running_changes_stream(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, days: int | None = None
) -> DataFrame:
    """For each day and word used on it, the word's running count after that day.

    Lines are streamed in micro-batches of one day, each without its re-sent
    copies, which share its day.  Counts stay in the query's checkpointed state,
    and each micro-batch stores those it changed.  A run on
    the same ``run_dir`` goes on with the days that are left; ``days`` limits
    how many a run takes.
    """
    run_dir = run_dir or new_run_dir(spark, "word_count_running_changes_stream")
    changes = recovery.UnitSink(f"{run_dir}/changes")
    start = lambda stream: word_count_changes(stream).writeStream.outputMode("update").foreachBatch(changes)
    stream_days(spark, lines(spark, tables_dir).select("line_id", "line", "received_at"), "received_at", "line_id", run_dir, start, days)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField(DAY, T.DateType()), T.StructField("count", T.LongType())])
    # A day that took two micro-batches has two counts for a word; the later one is the greater.
    return changes.units(spark, schema).groupBy(DAY, "word").agg(F.max("count").alias("count"))


TEXT_CLEANUP_SQL = f"""
SELECT line_id, replace(upper(replace(line, 'ß', 'ss')), ' ', '') AS trim_result
FROM text_lines WHERE line IS NOT NULL AND NOT contains(line, '{BLOCKED}')
"""


def cleaned(frame: DataFrame) -> DataFrame:
    """Blocked and null lines dropped, the rest upper-cased with spaces removed."""
    kept = rows.filter_rows(frame, "line", BLOCKED)
    return kept.select("line_id", text.remove_spaces(text.upper_full("line")).alias("trim_result"))


def text_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines holding the blocked substring, upper-case the rest and remove spaces."""
    return cleaned(lines(spark, tables_dir).select("line_id", "line"))


FILTER_ROWS_SQL = f"""
SELECT line_id, line_no, source, line, sent_at, received_at
FROM text_lines WHERE line IS NOT NULL AND NOT contains(line, '{BLOCKED}')
"""


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text rows whose line does not contain the blocked substring, all columns kept."""
    return rows.filter_rows(lines(spark, tables_dir), "line", BLOCKED)


TOKENIZE_WHITESPACE_SQL = f"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word FROM (
  SELECT line_id, words, unnest(range(1, len(words) + 1)) AS pos FROM (
    SELECT line_id, regexp_split_to_array(line, {DUCK_WHITESPACE}) AS words
    FROM (SELECT DISTINCT ON (line_id) * FROM text_lines) WHERE line IS NOT NULL))
"""


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace-separated piece of each distinct line, edge pieces kept."""
    return rows.tokenize_whitespace(distinct_lines(spark, tables_dir, "line"), "line", ["line_id"])


#: Bytes of text in a partition whose long lines fit into a dictionary of Parquet's usual size, 1 MB.
DICTIONARY_TEXT = 4 * 2**20

TOKENIZE_SPACE_SQL = """
SELECT line_id, line, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word FROM (
  SELECT line_id, line, words, unnest(range(1, len(words) + 1)) AS pos FROM (
    SELECT line_id, line, list_filter(string_split(line, ' '), lambda x: x <> '') AS words
    FROM (SELECT DISTINCT ON (line_id) * FROM text_lines) WHERE line IS NOT NULL))
"""


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty single-space piece of each distinct line, with the line.

    Every word repeats its line, so long lines make up most of the result.
    They come first in partitions of a few MB of text: Parquet then stores each
    of them once, in the column's dictionary, before short lines fill it.
    """
    table = lines(spark, tables_dir).select("line_id", "line").where("line IS NOT NULL")
    spread = layout.by_key(table, ["line_id", "line"], layout.parts_of_text(table, "line", DICTIONARY_TEXT))
    longest_first = rows.drop_copies(spread).sortWithinPartitions(F.length("line").desc())
    return rows.tokenize_space(longest_first, "line", ["line_id", "line"])


TEXT_UPPER_SQL = """
SELECT line_id, upper(replace(line, 'ß', 'ss')) AS line_upper FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
"""


def text_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line upper-cased with full Unicode case mapping."""
    return distinct_lines(spark, tables_dir, "line").select("line_id", text.upper_full("line").alias("line_upper"))


TEXT_REMOVE_SPACES_SQL = """
SELECT line_id, replace(line, ' ', '') AS no_spaces FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
"""


def text_remove_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line with every U+0020 removed; other whitespace stays."""
    return distinct_lines(spark, tables_dir, "line").select("line_id", text.remove_spaces("line").alias("no_spaces"))


UDF_MAP_FILTER_SQL = f"""
SELECT line_id, upper(replace(line, 'ß', 'ss')) AS upper
FROM text_lines WHERE line IS NOT NULL AND NOT contains(line, '{BLOCKED}')
"""


def keep_unblocked(line: pd.Series) -> pd.Series:
    """User predicate: the line is present and lacks the blocked substring."""
    return line.notna() & ~line.fillna("").str.contains(BLOCKED, regex=False)


def upper_case(line: pd.Series) -> pd.Series:
    """User mapping: full Unicode upper case."""
    return line.str.upper()


def udf_map_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a user predicate and a user mapping as vectorised UDFs on every row."""
    kept = custom.apply_predicate(lines(spark, tables_dir).select("line_id", "line"), keep_unblocked, ["line"])
    return custom.apply_mapping(kept, upper_case, ["line"], "upper", T.StringType()).select("line_id", "upper")


# A maximal run of space, tab, LF, VT, FF or CR.
_WHITESPACE_RUN = re.compile("[ \t\n\x0b\f\r]+")


def split_line(row: dict):
    """User function: one (line_id, pos, word) row per whitespace piece; none for null."""
    line = row["line"]
    if line is None:
        return []
    return [(row["line_id"], pos, word) for pos, word in enumerate(_WHITESPACE_RUN.split(line))]


UDTF_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)


def udtf_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a user function that emits zero or more rows per distinct line."""
    return custom.expand_rows(distinct_lines(spark, tables_dir, "line"), split_line, UDTF_SCHEMA)


SOURCE_TEXT_LINES_SQL = "SELECT DISTINCT ON (line_id) * FROM text_lines"


def source_text_lines(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest text lines as a stream into a line table, storing a re-sent line once.

    Each micro-batch replaces its own partition of the line table, so a
    restart from the checkpoint neither loses nor repeats a line.  A line is
    compared with the stored lines of the day it was received, so no ids stay
    in memory and no line is too late.
    """
    run_dir = run_dir or new_run_dir(spark, "source_text_lines")
    stream = stream_table(spark, tables_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    stored = recovery.UnitSink(f"{run_dir}/lines", DAY)

    def land(batch: DataFrame, number: int) -> None:
        stored(recovery.unseen_rows(batch.withColumn(DAY, utc_day("received_at")), number, "line_id", DAY, stored), number)

    run_until_caught_up(lambda: stream.writeStream.foreachBatch(land), f"{run_dir}/checkpoint")
    return read_stored(spark, f"{run_dir}/lines", stream.schema).select(*LINE_COLUMNS)


TOP_K = 100


def word_top_k_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent whitespace-separated words, from a frequent-items sketch."""
    words = distinct_lines(spark, tables_dir, "line").select(F.explode(text.split_whitespace("line")).alias("word"))
    return sketches.top_k(words, "word", TOP_K, "word", "est_count")


TRENDING_WORDS_DAILY_SQL = r"""
WITH words AS (
  SELECT CAST(sent_at AS DATE) AS day, unnest(string_split_regex(line, '[ \t\n\x0B\f\r]+')) AS word
  FROM (SELECT DISTINCT ON (line_id) * FROM text_lines) WHERE line IS NOT NULL),
counts AS (SELECT day, word, COUNT(*) AS count FROM words WHERE word <> '' GROUP BY day, word),
rises AS (SELECT c.day, c.word, c.count, c.count - COALESCE(b.count, 0) AS rise
          FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.day = c.day - 1)
SELECT day, CAST(place AS INT) AS place, word, count, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS place FROM rises WHERE rise > 0) WHERE place <= 10
"""

TRENDING_PLACES = 10


def trending_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each UTC day whose use rose most against the day before.

    Each count is also handed to the next day as the count to compare with, so
    one aggregate gives both and no join is needed.
    """
    lines = distinct_lines(spark, tables_dir, "sent_at", "line")
    day = F.date_from_unix_date(F.expr("CAST(unix_micros(sent_at) div 86400000000 AS INT)"))
    words = lines.select(day.alias("day"), F.explode(F.split("line", r"[ \t\n\x0B\f\r]+")).alias("word")).where("word != ''")
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    use = lambda on, n, before: F.struct(on.alias("day"), n.alias("count"), before.alias("before"))
    none = F.lit(0).cast("long")
    both = counts.select("word", F.explode(F.array(use(F.col("day"), F.col("n"), none), use(F.date_add("day", 1), none, F.col("n")))).alias("u"))
    compared = both.groupBy("u.day", "word").agg(F.sum("u.count").alias("count"), F.sum("u.before").alias("before"))
    rising = compared.withColumn("rise", F.col("count") - F.col("before")).where("rise > 0")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word"))
    return rising.withColumn("place", place).where(F.col("place") <= TRENDING_PLACES).select("day", "place", "word", "count", "rise")
