"""What a day's totals will be once late reports are in, as far as that evening's log can tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.log import PLACE, REPORT_KEY, report_lines, version_rank
from panelkit.plans.common import COUNTRY
from panelkit.session import claim_output, default_output, stored
from panelkit.sources.tables import read_log

REMEMBERED_DAYS = 7


def place_days(reports: DataFrame) -> DataFrame:
    """Per place and day: its count by midnight (``day0``) and at last, whether it reported by midnight, and its ``delay`` in days."""
    rank = version_rank(F.col("last_update"), F.col("sno"))
    in_time = F.col("last_update") < F.date_add("obs_date", 1).cast("timestamp_ntz")
    return reports.groupBy(*REPORT_KEY).agg(
        F.max_by("confirmed", F.when(in_time, rank)).alias("day0"), F.max_by("confirmed", rank).alias("latest"),
        F.greatest(F.datediff(F.min(F.col("last_update").cast("date")), "obs_date"), F.lit(0)).alias("delay"))


def expected_reports(days: DataFrame) -> DataFrame:
    """Places that have not reported by midnight though they had within the last week.

    One row per place and such day, with ``remembered``, its last count known in time, and the ``delay`` after
    which its report came (NULL: never).
    """
    in_time = days.where("delay = 0 AND day0 IS NOT NULL")
    order = Window.partitionBy(*PLACE).orderBy("obs_date")
    steps = in_time.select(*PLACE, "obs_date", F.col("day0").alias("remembered"), F.lead("obs_date").over(order).alias("next"))
    last = F.least(F.date_add("obs_date", REMEMBERED_DAYS), F.date_sub("next", 1))
    steps = steps.where(F.coalesce(last > F.col("obs_date"), F.lit(False)))
    missing = steps.select(*PLACE, "remembered", F.explode(F.sequence(F.date_add("obs_date", 1), last)).alias("obs_date"))
    late = days.where("delay > 0").select(*(F.col(c).alias(f"late_{c}") for c in REPORT_KEY), "delay")
    same = [F.col(c).eqNullSafe(F.col(f"late_{c}")) for c in REPORT_KEY]
    return missing.join(late, same[0] & same[1] & same[2], "left").select(*PLACE, "obs_date", "remembered", "delay")


def late_report_estimate(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each country's confirmed total as reported by midnight, as known at last, and as estimated that midnight.

    The estimate adds the last counts of places that have not reported yet, times the share of such
    reports that came in the end.  That share rests on earlier days and on what had arrived by
    that midnight; it is worked out from a table by report date and days of delay,
    which is written to ``output_dir``.
    """
    path = output_dir or default_output(spark, "late_reports", tables_dir)
    claim_output(spark, path)
    reports = report_lines(read_log(spark, tables_dir)).where("country_region IS NOT NULL AND last_update IS NOT NULL")
    days = stored(place_days(reports))
    missing = expected_reports(days)
    missing.groupBy(COUNTRY, "obs_date", "delay").agg(F.sum("remembered").alias("confirmed"), F.count("*").alias("reports")).write.mode("overwrite").parquet(path)
    delays = spark.read.parquet(path)

    # Expected and arrived reports up to each midnight; one row per day of the calendar.
    due = delays.select(F.date_add("obs_date", 1).alias("day"), F.col("reports").alias("due"), F.lit(0).alias("came"))
    came = delays.where("delay IS NOT NULL").select(F.date_add("obs_date", F.col("delay")).alias("day"), F.lit(0), "reports")
    every = days.select(F.col("obs_date").alias("day")).distinct().select("day", F.lit(0), F.lit(0))
    so_far = Window.orderBy("day")
    known = due.union(came).union(every).groupBy("day").agg(F.sum("due").alias("due"), F.sum("came").alias("came"))
    share = known.select(F.col("day").alias("obs_date"), F.try_divide(F.sum("came").over(so_far), F.sum("due").over(so_far)).alias("share"))

    totals = days.groupBy(COUNTRY, "obs_date").agg(F.sum("day0").alias("reported"), F.sum("latest").alias("latest"))
    absent = delays.groupBy(COUNTRY, "obs_date").agg(F.sum("confirmed").alias("absent"))
    found = totals.join(absent, [COUNTRY, "obs_date"], "left").join(share, "obs_date", "left")
    return found.select(COUNTRY, "obs_date", "reported", "latest", (F.col("reported") + F.coalesce(F.col("absent") * F.col("share"), F.lit(0.0))).alias("estimate"))
