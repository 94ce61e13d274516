"""Jobs over ``requests``: function calls sent by clients.

A request names a function and carries an argument text.  Rows sharing a
``request_id`` are retries of one request and are answered once.  Function
names match exactly: ``"ADD"`` or ``" add"`` are unknown functions.

Serving is a narrow projection from the request table to a response table:
there is no server, and every request of the table is answered in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parse import strict_int_list_sum
from rillet.functions.text import split_spaces
from rillet.operators import history, rows
from rillet.plans import literals
from rillet.session import new_run_dir
from rillet.sinks.tables import ParquetTableSink
from rillet.sources.tables import read_table

ADD, ECHO = "add", "echo"
ECHO_PREFIX = literals.ECHO_PREFIX


def distinct_requests(spark: SparkSession, tables_dir: str, function: str | None = None) -> DataFrame:
    """One row per request_id (retries are exact copies), optionally only those calling ``function``."""
    frame = read_table(spark, tables_dir, "requests")
    if function is not None:
        frame = frame.where(F.col("function") == F.lit(function))
    return rows.drop_copies(frame)


def add_result():
    """(ok, text of the sum) of an ``add`` request's comma-separated integers."""
    ok, total = strict_int_list_sum("args")
    return ok, total.cast("string")


def echo_result():
    """``"echo:"`` followed by the argument text; null args give null."""
    return F.concat(F.lit(ECHO_PREFIX), F.col("args"))


# A comma item is a strict integer: an optional sign and ASCII digits, in 32 bits.
DUCK_ITEM_OK = "(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) BETWEEN -2147483648 AND 2147483647)"
DUCK_ITEMS = (
    "CASE WHEN regexp_replace(args, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(args, ',+$', ''), ',') END"
)
DUCK_ADD_OK = (
    f"COALESCE(args IS NOT NULL AND args <> '' AND "
    f"COALESCE(list_bool_and(list_transform({DUCK_ITEMS}, lambda x: COALESCE({DUCK_ITEM_OK}, FALSE))), TRUE), FALSE)"
)
DUCK_ADD_SUM = f"CAST(COALESCE(list_sum(list_transform({DUCK_ITEMS}, lambda x: TRY_CAST(x AS BIGINT))), 0) AS VARCHAR)"

REQUEST_SUM_SQL = f"""
SELECT request_id, CASE WHEN {DUCK_ADD_OK} THEN {DUCK_ADD_SUM} END AS result, {DUCK_ADD_OK} AS ok
FROM (SELECT DISTINCT ON (request_id) * FROM requests WHERE function = 'add')
"""


def request_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each add request with the sum of its integers as text; bad items fail it."""
    ok, result = add_result()
    return distinct_requests(spark, tables_dir, ADD).select("request_id", result.alias("result"), ok.alias("ok"))


REQUEST_ECHO_SQL = """
SELECT request_id, 'echo:' || args AS result
FROM (SELECT DISTINCT ON (request_id) * FROM requests WHERE function = 'echo')
"""


def request_echo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each echo request with its argument prefixed by "echo:"."""
    return distinct_requests(spark, tables_dir, ECHO).select("request_id", echo_result().alias("result"))


REQUEST_RESULTS_SQL = f"""
SELECT request_id, client, function,
  CASE WHEN function = 'add' AND {DUCK_ADD_OK} THEN {DUCK_ADD_SUM}
       WHEN function = 'echo' THEN 'echo:' || args END AS result,
  CASE WHEN function = 'add' THEN CASE WHEN {DUCK_ADD_OK} THEN 'ok' ELSE 'bad_args' END
       WHEN function = 'echo' THEN CASE WHEN args IS NULL THEN 'bad_args' ELSE 'ok' END
       ELSE 'unknown_function' END AS status
FROM (SELECT DISTINCT ON (request_id) * FROM requests)
"""


def responses(requests: DataFrame) -> DataFrame:
    """Dispatch each request by exact function name; mark bad arguments and unknown functions."""
    ok, added = add_result()
    function = F.col("function")
    is_add, is_echo = function == F.lit(ADD), function == F.lit(ECHO)
    result = F.when(is_add & ok, added).when(is_echo, echo_result())
    status = (
        F.when(is_add, F.when(ok, F.lit("ok")).otherwise(F.lit("bad_args")))
        .when(is_echo, F.when(F.col("args").isNull(), F.lit("bad_args")).otherwise(F.lit("ok")))
        .otherwise(F.lit("unknown_function"))
    )
    return requests.select("request_id", "client", "function", result.alias("result"), status.alias("status"))


def request_results(spark: SparkSession, tables_dir: str, run_dir: str | None = None, sink=None) -> DataFrame:
    """Serve every request once and store the responses in a response table keyed by request_id."""
    run_dir = run_dir or new_run_dir(spark, "request_results")
    sink = sink or ParquetTableSink(f"{run_dir}/responses")
    sink(responses(distinct_requests(spark, tables_dir)), 0)
    return sink.contents(spark).select("request_id", "client", "function", "result", "status")


REQUEST_ERRORS_SQL = f"""
SELECT request_id, client, function, status FROM ({REQUEST_RESULTS_SQL}) WHERE status <> 'ok'
"""


def request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests answered with an error, with the client to report it to."""
    answered = responses(distinct_requests(spark, tables_dir))
    return answered.where(F.col("status") != F.lit("ok")).select("request_id", "client", "function", "status")


REQUEST_WORD_COUNTS_SQL = """
WITH asked AS (
  SELECT DISTINCT request_id, client, received_at, unnest(string_split(args, ' ')) AS word FROM requests WHERE function = 'echo'),
said AS (SELECT received_at, unnest(string_split(line, ' ')) AS word FROM (SELECT DISTINCT ON (line_id) * FROM text_lines))
SELECT request_id, client, asked.word, COUNT(said.word) AS count
FROM asked LEFT JOIN said ON said.word = asked.word AND said.received_at <= asked.received_at
WHERE asked.word <> '' GROUP BY request_id, client, asked.word
"""


def request_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each echo request with the running count, at the time it came, of every word in it.

    A word's count covers all lines received until then, those of the same
    moment included.
    """
    asked = distinct_requests(spark, tables_dir, ECHO)
    words = asked.select("request_id", "client", "received_at", F.explode(F.array_distinct(split_spaces("args"))).alias("word"))
    lines = rows.drop_copies(read_table(spark, tables_dir, "text_lines").select("line_id", "received_at", "line"))
    said = lines.select("received_at", F.explode(split_spaces("line")).alias("word"))
    return history.count_until(words, said, ["word"], "received_at").select("request_id", "client", "word", "count")
