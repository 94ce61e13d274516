"""Reading the input tables, as static frames or as file streams.

A table lives at ``{tables_dir}/{name}.parquet``: either one Parquet file or a
folder of Parquet files.  Static reads let Catalyst prune columns and push
filters into the scan; stream reads use the declared schemas in
:mod:`rillet.sources.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rillet.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` as a static frame."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Bytes of input of one micro-batch, so that a first run over a large folder takes many.
MAX_BYTES_PER_TRIGGER = 100 * 2**30


def _limited(reader: DataStreamReader, max_files_per_trigger: int | None) -> DataStreamReader:
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(MAX_BYTES_PER_TRIGGER))


def _file_or_folder(path: str) -> str:
    """``path`` as a pattern that fits only itself: file streams take folders, but patterns may also fit files."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
    latest_first: bool = False,
) -> DataFrame:
    """The table ``name`` as a file stream with its declared schema.

    A table folder streams every file in it, oldest first; a table may also be
    a single file, on any file system that Spark reads.  A missing table is an error.
    """
    schema, path = schemas.BY_TABLE[name], table_path(tables_dir, name)
    # A pattern that fits nothing would give an empty stream; a plain read fails.
    spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema).option("latestFirst", str(latest_first).lower())
    return _limited(reader, max_files_per_trigger).parquet(_file_or_folder(path))


def stream_folder(
    spark: SparkSession, path: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files holding rows of table ``name``, as a file stream."""
    reader = spark.readStream.schema(schemas.BY_TABLE[name])
    reader = _limited(reader, max_files_per_trigger)
    return reader.parquet(path)


def stream_text(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plain text files under ``path`` as a stream of lines, one ``line`` column.

    Files are picked up oldest first; each file line is one row, its line
    break removed.  Word jobs take this frame as they take ``text_lines``.
    """
    reader = spark.readStream
    reader = _limited(reader, max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "line")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files under ``path`` as a static frame of lines."""
    return spark.read.text(path).withColumnRenamed("value", "line")
