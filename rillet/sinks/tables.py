"""Table sinks for batch writes.

A sink is a callable ``sink(frame, unit)`` that stores one delivery unit (a
micro-batch or a range of batches).  Every sink here is idempotent per unit
or says plainly that it is not:

* :class:`ParquetTableSink`: a Parquet table partitioned by unit; a retried
  unit replaces its own partition, so no row is stored twice.
* :class:`JdbcTableSink`: appends to a database table through Spark's JDBC
  writer, with a per-statement query timeout and batched inserts.  A JDBC
  append is at-least-once: give the target a unique key on the row identity
  (for example ``(batch_id, seq)``) so a retried unit is rejected instead of
  stored twice, or write through a staging table and publish it in one
  transaction of the database's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.streaming.recovery import UnitSink


class ParquetTableSink(UnitSink):
    """A Parquet table at ``path``; each unit lives in its own partition."""

    def contents(self, spark: SparkSession) -> DataFrame:
        return self.read(spark)


class JdbcTableSink:
    """Appends units to the JDBC table ``table`` at ``url``.

    ``properties`` carries the driver class and credentials, which come from
    the caller and are never fixed here.  Each statement gets
    ``query_timeout`` seconds; rows are inserted ``batch_size`` at a time.
    """

    def __init__(
        self,
        url: str,
        table: str,
        properties: dict[str, str] | None = None,
        *,
        query_timeout: int = 30,
        batch_size: int = 1000,
        columns: list[str] | None = None,
    ):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.query_timeout = query_timeout
        self.batch_size = batch_size
        self.columns = columns

    def options(self) -> dict[str, str]:
        """The writer options used for every unit."""
        return {
            **self.properties,
            "queryTimeout": str(self.query_timeout),
            "batchsize": str(self.batch_size),
        }

    def __call__(self, frame: DataFrame, unit: int) -> None:
        out = frame.select(*self.columns) if self.columns else frame
        out.write.mode("append").options(**self.options()).jdbc(self.url, self.table)

    def contents(self, spark: SparkSession) -> DataFrame:
        return spark.read.options(**self.properties).jdbc(self.url, self.table)
