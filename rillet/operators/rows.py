"""Row-level operators: filters, projections, maps, token expansion and fan-out.

All are narrow transformations that stay inside one whole-stage-codegen span;
none shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rillet.functions import text


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per record where rows sharing a record id are exact copies.

    Planned as a hash aggregate over all columns: copies collapse inside each
    task before the shuffle, with no sort.  Rows that share an id but differ
    elsewhere need ``dropDuplicates([id])`` instead.
    """
    return df.distinct()


def filter_rows(df: DataFrame, column: str, blocked: str) -> DataFrame:
    """Keep rows whose ``column`` is not null and lacks the literal ``blocked``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~text.contains_literal(c, blocked))


def project_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Keep only ``fields``, in that order."""
    return df.select(*fields)


def map_replace(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """One row in, one row out, replacing every field with ``outputs``."""
    return df.select(*[expr.alias(name) for name, expr in outputs.items()])


def each_append(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Append computed fields and keep every input field."""
    return df.withColumns(dict(outputs))


def observe(df: DataFrame, metrics: Mapping[str, Column], name: str | None = None):
    """Let rows pass unchanged while Spark collects ``metrics`` about them.

    Returns ``(frame, observation)``.  On a batch frame the observation holds
    the metrics once an action has run; on a stream pass ``name`` and read
    them per micro-batch from the query progress (``observedMetrics``).
    """
    exprs = [expr.alias(key) for key, expr in metrics.items()]
    if name is not None:
        return df.observe(name, *exprs), None
    observation = Observation()
    return df.observe(observation, *exprs), observation


def tokenize(
    df: DataFrame,
    column: str,
    pieces: Column,
    keep: list[str],
    pos_col: str = "pos",
    word_col: str = "word",
) -> DataFrame:
    """One row per element of ``pieces`` with its 0-based position."""
    return df.select(*keep, F.posexplode(pieces).alias(pos_col, word_col)).withColumn(
        pos_col, F.col(pos_col).cast("int")
    )


def tokenize_whitespace(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Pieces between whitespace runs, keeping empty edge pieces; null lines give none."""
    return tokenize(df, column, text.split_whitespace(column), keep)


def tokenize_space(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Non-empty pieces between single spaces; null or all-space lines give none."""
    return tokenize(df, column, text.split_spaces(column), keep)


def fan_out(df: DataFrame, keep: list[str], branches: Mapping[str, Column], tag_col: str = "branch",
            value_col: str = "value") -> DataFrame:
    """Send every row to each branch, as one output tagged with the branch name.

    The input is read once; each row becomes one row per branch.  Writing the
    result partitioned by ``tag_col`` gives every branch its own output.
    """
    structs = [F.struct(F.lit(name).alias(tag_col), expr.alias(value_col)) for name, expr in branches.items()]
    return df.select(*keep, F.inline(F.array(*structs)))


def write_branches(tagged: DataFrame, path: str, tag_col: str = "branch") -> None:
    """Write each branch of a :func:`fan_out` result to its own folder under ``path``.

    One pass over the input feeds every branch; the write splits them.
    """
    tagged.write.mode("overwrite").partitionBy(tag_col).parquet(path)
