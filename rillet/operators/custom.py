"""Hooks for user code that a column expression cannot express.

Column expressions come first; these run user Python through Arrow batches:

* :func:`apply_predicate` / :func:`apply_mapping`: vectorised scalar UDFs;
* :func:`expand_rows`: a function emitting zero or more rows per input row;
* :func:`fold_groups`: an ordered, sequential fold per group (no merge step);
* :func:`combine_groups`: an associative aggregate, partial per batch of rows and
  merged after a shuffle on the group key, so no group's raw rows are
  gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _keys(column: pd.Series) -> list:
    """Group keys of a batch; pandas turns nulls into NaN, which never equals itself, so they become None."""
    return [None if k != k else k for k in column.tolist()]


def apply_predicate(df: DataFrame, predicate: Callable[..., pd.Series], columns: list[str]) -> DataFrame:
    """Keep rows for which ``predicate(*series) -> bool series`` is true."""
    udf = F.pandas_udf(predicate, T.BooleanType())
    return df.where(udf(*[F.col(c) for c in columns]))


def apply_mapping(
    df: DataFrame,
    mapping: Callable[..., pd.Series],
    columns: list[str],
    out: str,
    out_type: T.DataType,
) -> DataFrame:
    """Append ``out = mapping(*series)``, a one-to-one vectorised user function."""
    udf = F.pandas_udf(mapping, out_type)
    return df.withColumn(out, udf(*[F.col(c) for c in columns]))


def expand_rows(
    df: DataFrame,
    expand: Callable[[dict], Iterable[tuple]],
    out_schema: T.StructType,
) -> DataFrame:
    """Run ``expand(row) -> rows`` on every row; each input row may give 0..n rows.

    Rows are handed over in Arrow batches; the output is rebuilt as one pandas
    frame per batch.
    """
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            produced = [out for row in batch.to_dict("records") for out in expand(row)]
            yield pd.DataFrame.from_records(produced, columns=names)

    return df.mapInPandas(run, out_schema)


def fold_groups(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    init: Callable[[], object],
    step: Callable[[object, dict], object],
    out: str,
    out_type: T.DataType,
) -> DataFrame:
    """A sequential fold per group, visiting rows in ``order_col`` order.

    ``step(acc, row)`` is applied from ``init()``; there is no merge step.
    Rows are hash-partitioned by group and sorted by (group, order) inside
    each partition, so a group's rows arrive together and in order: the fold
    streams through them holding one accumulator, never a whole group.
    """
    schema = T.StructType([df.schema[c] for c in group_cols] + [T.StructField(out, out_type)])
    names = [*group_cols, out]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, acc, done = None, None, []
        for batch in batches:
            columns = [_keys(batch[c]) for c in group_cols]
            records = batch.to_dict("records")
            for i, row in enumerate(records):
                row_key = tuple(col[i] for col in columns)
                if row_key != key:
                    if key is not None:
                        done.append((*key, acc))
                    key, acc = row_key, init()
                acc = step(acc, row)
            if done:
                yield pd.DataFrame.from_records(done, columns=names)
                done = []
        if key is not None:
            yield pd.DataFrame.from_records([(*key, acc)], columns=names)

    ordered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, order_col)
    return ordered.mapInPandas(run, schema)


def combine_groups(
    df: DataFrame,
    group_col: str,
    lift: Callable[[pd.DataFrame], pd.Series],
    combine: Callable[[object, object], object],
    zero: object,
    out: str,
    out_type: T.DataType,
) -> DataFrame:
    """An associative aggregate: per-partition partials, then a merge per group.

    ``lift(frame) -> series`` maps rows to values, ``combine(a, b)`` merges two
    values and ``zero`` is its identity.  Each batch of rows gives one partial
    per group in it; the shuffle on the group key moves only partials, never
    raw rows.  They are sorted by group and merged one group after the other,
    so a task holds one accumulator however many groups it has.
    """
    key_field = df.schema[group_col]
    partial_schema = T.StructType([key_field, T.StructField("_partial", out_type)])
    out_schema = T.StructType([key_field, T.StructField(out, out_type)])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            acc: dict = {}
            for key, value in zip(_keys(batch[group_col]), lift(batch).tolist()):
                acc[key] = combine(acc.get(key, zero), value)
            yield pd.DataFrame({group_col: list(acc.keys()), "_partial": list(acc.values())})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        started, current, acc = False, None, zero
        for batch in batches:
            done = []
            for key, value in zip(_keys(batch[group_col]), batch["_partial"].tolist()):
                if started and key != current:
                    done.append((current, acc))
                    acc = zero
                started, current, acc = True, key, combine(acc, value)
            if done:
                yield pd.DataFrame.from_records(done, columns=[group_col, out])
        if started:
            yield pd.DataFrame.from_records([(current, acc)], columns=[group_col, out])

    ordered = df.mapInPandas(partials, partial_schema).repartition(group_col).sortWithinPartitions(group_col)
    return ordered.mapInPandas(merged, out_schema)
