"""The observation log consumed as a stream.

Each job keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended.  Sinks are exactly-once or
idempotent: the file sink commits through its own log, and the
``foreachBatch`` sinks merge with an order-free, repeatable rule, so a
micro-batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.dates import parse_update_time
from panelkit.plans.log import country_totals_of_reports, current_reports, ingest_frame, merge_reports, typed_table
from panelkit.session import claim_output, default_output
from panelkit.sources.tables import LOG_SCHEMA, read_log, table_path


def log_stream(spark: SparkSession, tables_dir: str, name: str = "daily_reports",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the log's Parquet files with the declared schema.

    New files that appear in the table's folder are picked up by later
    micro-batches.  A table stored as a single file is read from its parent
    folder through a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = [r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).select("path").limit(2).collect()]
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _run(writer, output_path: str | None = None) -> None:
    q = writer.trigger(availableNow=True)
    query = q.start(output_path) if output_path else q.start()
    query.awaitTermination()


def streaming_log_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         checkpoint_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously load the log into the typed table, quarantining unusable dates.

    Appends to a Parquet folder partitioned by outcome (the layout of
    ``plans.log.write_ingest``) through the exactly-once file sink.
    Returns the typed table once every available file is processed.
    """
    path = output_dir or default_output(spark, "observation_log_stream", tables_dir)
    ck = checkpoint_dir or f"{path}/_checkpoint"
    claim_output(spark, path)
    stream = ingest_frame(log_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
    _run(stream.writeStream.format("parquet").partitionBy("outcome")
         .option("checkpointLocation", ck), f"{path}/table")
    return typed_table(spark, f"{path}/table")


def streaming_country_daily_totals(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                   checkpoint_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-country daily totals of the current report versions, kept up to date from a stream.

    Every micro-batch adds its report versions to a table (a later version
    replaces an earlier one when read), and the totals are summed from it.
    Nothing stored is replaced, so stops and replays neither lose nor
    double-count lines.
    """
    path = output_dir or default_output(spark, "country_daily_totals_stream", tables_dir)
    ck = checkpoint_dir or f"{path}/_checkpoint"
    claim_output(spark, path)
    reports_path = f"{path}/reports"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_reports(batch.sparkSession, batch, reports_path)

    # An empty first merge makes the table, so that it can be read even if no batch comes.
    merge_reports(spark, read_log(spark, tables_dir).limit(0), reports_path)
    _run(log_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
         .writeStream.foreachBatch(merge).option("checkpointLocation", ck))
    return country_totals_of_reports(current_reports(spark, reports_path))


def streaming_update_volume(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            checkpoint_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines per hour of their ``last_update`` time, counted from a stream.

    The hourly counts live in the streaming state; each micro-batch
    rewrites the full result (one row per hour, bounded by the calendar),
    so late lines still count in their hour and a replay is harmless.
    """
    path = output_dir or default_output(spark, "update_volume_stream", tables_dir)
    ck = checkpoint_dir or f"{path}/_checkpoint"
    claim_output(spark, path)
    stream = log_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    t = parse_update_time(F.col("last_update"))
    counts = stream.where(t.isNotNull()).groupBy(F.window(t, "1 hour")).agg(F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("window.start").alias("window_start"), "lines") \
            .write.mode("overwrite").parquet(f"{path}/hours")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", ck))
    return spark.read.parquet(f"{path}/hours")
