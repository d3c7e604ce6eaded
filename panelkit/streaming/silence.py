"""Alerts for places that stop reporting, raised while the observation log arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import parse_report_date
from panelkit.operators.log import PLACE
from panelkit.plans.common import COUNTRY
from panelkit.plans.log_panels import usual_country
from panelkit.session import claim_output, default_output, exists
from panelkit.streaming.log_stream import log_stream

DAYS_SCHEMA = "country_region string, province_state string, obs_date date"
ALERTS_SCHEMA = "country_region string, province_state string, last_report date, alert_date date, back_date date"


def reported_days(log: DataFrame) -> DataFrame:
    """The days on which each named place reported, each once."""
    days = log.select(usual_country().alias(COUNTRY), "province_state", parse_report_date("observation_date").alias("obs_date"))
    return days.dropna().distinct()


def silences(days: DataFrame, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` days without a report, up to the last day on which any place reported.

    ``last_report`` is the day before, ``alert_date`` the day that makes the run long enough, and ``back_date`` the
    next report, NULL if there is none yet.
    """
    end = days.agg(F.max("obs_date").alias("end"))
    order = Window.partitionBy(*PLACE).orderBy("obs_date")
    steps = days.distinct().withColumn("back_date", F.lead("obs_date").over(order)).join(F.broadcast(end))  # one row
    quiet = F.datediff(F.coalesce(F.date_sub("back_date", 1), "end"), "obs_date")
    return steps.where(quiet >= least_days).select(*PLACE, F.col("obs_date").alias("last_report"), F.date_add("obs_date", least_days).alias("alert_date"), "back_date")


def silent_place_alerts(spark: SparkSession, tables_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the log as a stream; returns the silences known once every available file is processed.

    Each micro-batch adds its places' days under ``days`` and writes the alerts that are new or have changed
    under ``raised``.  Both go to a folder of the batch's own, so a batch that is replayed after a stop
    writes the same again.  A late line can shorten, split or end a silence; the result takes that into account.
    """
    path = output_dir or default_output(spark, "silent_places", tables_dir)
    claim_output(spark, path)

    def read(kind: str, schema: str, before: int | None = None) -> DataFrame:
        if not exists(spark, f"{path}/{kind}"):
            return spark.createDataFrame([], schema)
        found = spark.read.schema(f"{schema}, batch long").parquet(f"{path}/{kind}")
        return (found if before is None else found.where(F.col("batch") < before)).drop("batch")

    def watch(batch: DataFrame, batch_id: int) -> None:
        reported_days(batch).write.mode("overwrite").parquet(f"{path}/days/batch={batch_id}")
        known = read("raised", ALERTS_SCHEMA, before=batch_id)
        silences(read("days", DAYS_SCHEMA)).exceptAll(known.distinct()).write.mode("overwrite").parquet(f"{path}/raised/batch={batch_id}")

    stream = log_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint_dir or f"{path}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return silences(read("days", DAYS_SCHEMA))
