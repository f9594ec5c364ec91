"""Incremental processing of sales lines with Structured Streaming.

* :func:`ingest_sales` appends every new sales line, cleansed by the silver
  rules, to the silver sales table, beside the rows that batch loads stored
  there.  The checkpoint records which source files were read and keeps each
  micro-batch until all its files are in the table, so a stopped job resumes
  without losing or repeating a line.
* :func:`daily_sales_totals` keeps running totals per order day in streaming
  state.  There is no watermark: a line that arrives long after later days
  still lands in its own day, and the number of groups is bounded by the
  number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearhouse.plans import silver
from gearhouse.sources.schemas import bronze_schema
from gearhouse.sources.store import Warehouse, append_once, scratch_root

SALES = "crm_sales_details"


def sales_stream(
    spark: SparkSession, landing_dir: str, file_pattern: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw sales lines from Parquet files arriving in ``landing_dir``, cleansed as in silver.

    The load stamp is the micro-batch time, so lines of one batch share it.
    """
    reader = spark.readStream.schema(bronze_schema(SALES)).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_dir)
    return silver.sales(raw, F.localtimestamp())


def ingest_sales(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_pattern: str = "*",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending cleansed sales lines to the silver sales table at ``table_path``.

    With ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps polling the landing folder.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        append_once(batch, f"{checkpoint_path.rstrip('/')}/batches/{batch_id}", table_path)

    writer = (
        sales_stream(spark, landing_dir, file_pattern, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
    )


def daily_sales_totals(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_pattern: str = "*",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining per-day totals of cleansed sales lines in the table at ``table_path``.

    The totals live in the query's state store (restored from the checkpoint
    after a restart).  Each micro-batch emits the complete set of days and
    replaces the stored table with it, which is idempotent if a batch is
    replayed after a failure.
    """
    totals = _daily_totals(sales_stream(spark, landing_dir, file_pattern, max_files_per_trigger))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _extract(source_dir: str) -> str:
    """Pattern of the sales extract, which may be one file or a folder of part files."""
    return f"{source_dir}/{SALES}.parquet*"


def stream_sales_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sales extract in ``source_dir`` into a silver sales table; return the table."""
    base = root or scratch_root(spark, "sales-ingest")
    wh = Warehouse(base)
    query = ingest_sales(spark, _extract(source_dir), wh.paths(spark, "silver", SALES)[-1], f"{base}/_checkpoints/ingest", "*.parquet")
    query.awaitTermination()
    return wh.read(spark, "silver", SALES)


def stream_daily_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sales extract in ``source_dir`` into running daily totals; return the totals."""
    base = root or scratch_root(spark, "daily-sales")
    table = f"{base}/daily_sales"
    query = daily_sales_totals(spark, _extract(source_dir), table, f"{base}/_checkpoints/daily", "*.parquet")
    query.awaitTermination()
    return spark.read.parquet(table)
