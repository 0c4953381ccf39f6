"""Structured Streaming forms of the curation jobs.

Both read landed files as a stream with the raw schema declared up front and keep their progress
in a checkpoint folder, so a stopped stream resumes where it committed: files already processed
are never read again and no output is written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.functions.numeric import MONEY, kpi_margin_pct
from bistro.plans.market import CURATED_ORDER, MARKET_RAW_SCHEMA, curate_market_orders
from bistro.plans.store import STORE_RAW_SCHEMA, curate_store_sales
from bistro.sources.files import read_parquet

# Names the folder of every complete result; a row appears in one step, as a file of its own.
PUBLISHED = "published"


def landed_files(data_dir: str, table: str) -> str:
    """A pattern for a stream over one landed table, be it a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def _source(spark: SparkSession, landing: str, schema: str, glob: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def stream_curate_market_orders(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Curates marketplace files arriving in ``landing`` into ``target`` (Parquet partitioned by
    anio and mes, appended through the file sink's commit log). Returns the started query; with
    ``available_now`` it stops by itself once every present file is processed."""
    curated = curate_market_orders(_source(spark, landing, MARKET_RAW_SCHEMA, glob, max_files_per_trigger))
    writer = (curated.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .partitionBy("anio", "mes"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target)


def read_stream_target(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a curated stream target."""
    schema = curate_market_orders(spark.createDataFrame([], MARKET_RAW_SCHEMA)).schema
    return read_parquet(spark, target, schema).select(*CURATED_ORDER)


def stream_margin_monthly(spark: SparkSession, landing: str, kpi_path: str, checkpoint: str,
                          glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Keeps the monthly margin KPI per category current while e-commerce lines arrive.

    Exact sums per (anio, mes, category) live in checkpointed state with no watermark, so rows
    count however late they arrive; the key space is months x categories, not rows. Each
    micro-batch writes the full, updated result to a new folder, which ``read_margin_monthly`` follows
    only once it is complete: a reader sees the old table or the new one, never a part. Folders that
    were followed before stay, as someone may still read them.
    """
    curated = curate_store_sales(_source(spark, landing, STORE_RAW_SCHEMA, glob, max_files_per_trigger))
    sums = curated.groupBy("anio", "mes", "category").agg(
        F.sum(F.col("sales").cast(MONEY)).alias("sales_sum"), F.sum(F.col("profit").cast(MONEY)).alias("profit_sum"))

    def publish(batch: DataFrame, epoch: int) -> None:
        version = f"{epoch:012d}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{kpi_path}/{version}")
        published = spark.createDataFrame([(epoch, version)], "epoch bigint, version string").withColumn("at", F.current_timestamp())
        published.coalesce(1).write.mode("append").parquet(f"{kpi_path}/{PUBLISHED}")

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_margin_monthly(spark: SparkSession, kpi_path: str) -> DataFrame:
    """The monthly KPI published last, with its margin percentage."""
    published = read_parquet(spark, f"{kpi_path}/{PUBLISHED}")
    version = published.agg(F.max_by("version", F.struct("epoch", "at"))).first()[0]
    sums = read_parquet(spark, f"{kpi_path}/{version}")
    out = sums.select("anio", "mes", "category", F.col("sales_sum").cast("double").alias("total_sales"),
                      F.col("profit_sum").cast("double").alias("total_profit"))
    out = out.withColumn("margen_pct", kpi_margin_pct("total_profit", "total_sales"))
    return out.orderBy(F.col("anio").asc_nulls_last(), F.col("mes").asc_nulls_last(),
                       F.col("total_profit").desc_nulls_last(), F.col("category").asc_nulls_last())
