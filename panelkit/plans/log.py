"""Reports and tables built from the observation log (``daily_reports``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import presets
from panelkit.functions.dates import parse_report_date, report_date_outcome
from panelkit.operators.log import (
    LOG_COLUMNS, PLACE, REPORT_KEY, latest_versions, report_lines, version_rank,
)
from panelkit.operators.rollup import daily_totals
from panelkit.plans.common import COUNTRY
from panelkit.session import claim_output, default_output, exists
from panelkit.sources.tables import read_log, read_table

TYPED_COLUMNS = LOG_COLUMNS
VERSIONS_SCHEMA = (
    "country_region string, province_state string, obs_date date, last_update timestamp_ntz, sno long, "
    "confirmed double, deaths double, recovered double, obs_month string"
)


# ------------------------------------------------------------------ ingest

def ingest_frame(log: DataFrame) -> DataFrame:
    """Every line with its validation ``outcome``, typed date and the raw date text."""
    return log.select(
        "sno",
        parse_report_date(F.col("observation_date")).alias("observation_date"),
        "province_state", "country_region", "last_update", "confirmed", "deaths", "recovered",
        F.col("observation_date").alias("observation_date_text"),
        report_date_outcome(F.col("observation_date")).alias("outcome"),
    )


def write_ingest(log: DataFrame, path: str) -> None:
    """Write typed lines and quarantined lines in one pass, partitioned by outcome.

    ``outcome=valid`` holds the typed table; ``outcome=missing_date`` and
    ``outcome=invalid_date`` are the quarantine, with the raw date text in
    ``observation_date_text``.  The folder is replaced on every run.
    """
    claim_output(log.sparkSession, path)
    ingest_frame(log).write.mode("overwrite").partitionBy("outcome").parquet(path)


def typed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "valid").select(*TYPED_COLUMNS)


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") != "valid").select(
        "sno", "observation_date_text", "province_state", "country_region", "last_update",
        "confirmed", "deaths", "recovered", "outcome",
    )


def observation_log_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the observation log into the typed table, quarantining unusable dates.

    Returns the typed table (one row per line with a valid date, repeated
    lines kept) read back from the written folder.
    """
    path = output_dir or default_output(spark, "observation_log", tables_dir)
    write_ingest(read_log(spark, tables_dir), path)
    return typed_table(spark, path)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per validation outcome, counted with and without repeats (lines with one ``sno`` are copies)."""
    log = read_log(spark, tables_dir)
    return log.groupBy(report_date_outcome(F.col("observation_date")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("sno").alias("distinct_lines")
    )


def daily_report_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation log without exact repeated lines (all eight columns, NULL equal NULL)."""
    return read_log(spark, tables_dir).distinct()


# --------------------------------------------------------- current reports

def merge_reports(spark: SparkSession, log: DataFrame, table_path: str) -> None:
    """Add the report versions of new log lines to the table at ``table_path``.

    The table keeps versions, partitioned by ``obs_month``, and
    ``current_reports`` picks the current one of each report.  Files are only
    ever added, so a stop at any moment loses nothing.  Versions that the
    table already holds are left out; to tell, only the serial numbers of
    the months that the new lines touch are read.  Merging the same lines
    again, in any batches, therefore changes nothing.
    """
    claim_output(spark, table_path)
    incoming = latest_versions(report_lines(log)).withColumn("obs_month", F.date_format("obs_date", "yyyy-MM")).persist()
    try:
        # At most one value per month of the calendar.
        months = [r.obs_month for r in incoming.select("obs_month").distinct().collect()]
        if exists(spark, table_path):
            known = _versions(spark, table_path).where(F.col("obs_month").isin(months)).select("sno")
            new = incoming.join(known, "sno", "left_anti")
        else:
            new = incoming
        new.hint("rebalance", "obs_month").write.mode("append").partitionBy("obs_month").parquet(table_path)
    finally:
        incoming.unpersist()


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(VERSIONS_SCHEMA).parquet(table_path)


def current_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of every report in a table that ``merge_reports`` keeps."""
    return latest_versions(_versions(spark, table_path)).select(
        "country_region", "province_state", "obs_date", "last_update", "sno",
        "confirmed", "deaths", "recovered",
    )


def compact_reports(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the current versions of the table at ``table_path`` as a new table at ``new_path``.

    The new table holds one row per report, and later merges can go on in it.  Switch to it once
    this returns: the old table stays as it is, so a stop at any moment loses nothing, and
    removing it is up to its owner.  Lines merged into the old table meanwhile can be merged into the new one
    again.  ``new_path`` must not hold a table yet.
    """
    if exists(spark, new_path):
        raise FileExistsError(f"{new_path} exists; choose a new folder")
    claim_output(spark, new_path)
    current = latest_versions(_versions(spark, table_path)).withColumn("obs_month", F.date_format("obs_date", "yyyy-MM"))
    current.hint("rebalance", "obs_month").write.partitionBy("obs_month").parquet(new_path)


def daily_report_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the observation log into the current-report table and return the table."""
    path = table_dir or default_output(spark, "current_reports", tables_dir)
    merge_reports(spark, read_log(spark, tables_dir), path)
    return current_reports(spark, path)


def country_totals_of_reports(reports: DataFrame) -> DataFrame:
    """Per country and day: sums of the current versions' counts and the number of reports."""
    return reports.groupBy(COUNTRY, "obs_date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"), F.count(F.lit(1)).alias("places"),
    )


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports sent more than once with different contents: first and current confirmed."""
    lines = read_log(spark, tables_dir).distinct()
    reports = report_lines(lines)
    rank = version_rank(F.col("last_update"), F.col("sno"))
    return reports.groupBy(*REPORT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("confirmed", rank).alias("first_confirmed"),
        F.max_by("confirmed", rank).alias("current_confirmed"),
    ).where("versions >= 2")


def log_vintage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's confirmed total per day as the log stated it that midnight, 7 and 14 days later, and last.

    Lines without a readable update time are left out, as nobody can tell when they were known.
    """
    reports = report_lines(read_log(spark, tables_dir)).where("country_region IS NOT NULL AND last_update IS NOT NULL")
    rank = version_rank(F.col("last_update"), F.col("sno"))
    known = {f"day{n}": F.col("last_update") < F.date_add("obs_date", n + 1).cast("timestamp_ntz") for n in (0, 7, 14)}
    known["latest"] = F.lit(True)
    versions = reports.groupBy(*REPORT_KEY).agg(*[F.max_by("confirmed", F.when(then, rank)).alias(name) for name, then in known.items()])
    return versions.groupBy(COUNTRY, "obs_date").agg(*[F.sum(name).alias(name) for name in known])


def log_place_id_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US county that each place name of the log stands for: matched, ambiguous or unmatched.

    The crosswalk names a county by ``uid`` or, without one, by area code.  Names are compared
    without case and outer white space.
    """
    def bare(name: str) -> Column:
        return F.regexp_replace(F.col(name), r"^\s+|\s+$", "")

    lines = read_log(spark, tables_dir).where((bare(COUNTRY) == "US") & F.col("province_state").isNotNull())
    places = lines.groupBy("province_state").agg(F.countDistinct("sno").alias("lines"))
    crosswalk = read_table(spark, tables_dir, "us_place_crosswalk").select(F.lower(bare("province_state")).alias("name"), "uid", "fips")
    counties = read_table(spark, tables_dir, presets.US_PANELS["confirmed"]).select("uid", "fips")
    by_uid = crosswalk.join(counties.select("uid"), "uid").select("name", "uid")
    by_area = crosswalk.where("uid IS NULL").select("name", "fips").join(counties, "fips").select("name", "uid")
    named = by_uid.union(by_area).groupBy("name").agg(F.countDistinct("uid").alias("candidates"), F.min("uid").alias("uid"))
    found = places.join(named, F.lower(bare("province_state")) == F.col("name"), "left").fillna(0, ["candidates"])
    n = F.col("candidates")
    status = F.when(n == 1, "matched").when(n > 1, "ambiguous").otherwise("unmatched")
    return found.select("province_state", F.when(n == 1, F.col("uid")).alias("uid"), status.alias("status"), "candidates", "lines")


def log_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each place's reporting span."""
    reports = report_lines(read_log(spark, tables_dir)).where(F.col("province_state").isNotNull())
    days = reports.select(*PLACE, "obs_date").distinct()
    w = Window.partitionBy(*PLACE).orderBy("obs_date")
    prev = F.lag("obs_date").over(w)
    steps = days.select(*PLACE, prev.alias("prev"), "obs_date")
    gaps = steps.where(F.datediff("obs_date", "prev") > 1)
    return gaps.select(
        *PLACE,
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"),
        (F.datediff("obs_date", "prev") - 1).cast("int").alias("days"),
    )


def gap_fill_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of each place's known span, missing days filled by straight-line interpolation.

    Known days are those whose current version has a confirmed count.  Each
    known day looks ahead to the place's next known day (one window per
    place, bounded by the calendar) and yields itself and the days between.
    """
    reports = latest_versions(report_lines(read_log(spark, tables_dir)))
    known = reports.where(F.col("province_state").isNotNull() & F.col("confirmed").isNotNull()) \
        .select(*PLACE, F.col("obs_date").alias("d0"), F.col("confirmed").alias("v0"))
    w = Window.partitionBy(*PLACE).orderBy("d0")
    steps = known.select("*", F.lead("d0").over(w).alias("d1"), F.lead("v0").over(w).alias("v1"))
    last = F.coalesce(F.date_sub("d1", 1), "d0")
    days = steps.withColumn("obs_date", F.explode(F.sequence("d0", last)))
    filled = F.col("obs_date") != F.col("d0")
    between = F.col("v0") + (F.col("v1") - F.col("v0")) * F.datediff("obs_date", "d0") / F.datediff("d1", "d0")
    return days.select(*PLACE, "obs_date", F.when(filled, between).otherwise(F.col("v0")).alias("confirmed"), filled.alias("filled"))


def log_panel_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily country confirmed totals of the log (current versions) against the confirmed panel."""
    log_tot = country_totals_of_reports(latest_versions(report_lines(read_log(spark, tables_dir)))) \
        .select(COUNTRY, "obs_date", F.col("confirmed").alias("log_confirmed"))
    panel = read_table(spark, tables_dir, presets.WORLD_PANELS["confirmed"])
    panel_tot = daily_totals({"confirmed": panel}, [COUNTRY]).select(
        COUNTRY, "obs_date", F.col("confirmed").alias("panel_confirmed")
    )
    return log_tot.join(panel_tot, [COUNTRY, "obs_date"]).withColumn(
        "diff", F.col("log_confirmed") - F.col("panel_confirmed")
    )


# ------------------------------------------------------------ approximate

def approx_distinct_places(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL place names per country (HyperLogLog++, ``rsd`` relative error)."""
    log = read_log(spark, tables_dir).where(F.col(COUNTRY).isNotNull())
    return log.groupBy(COUNTRY).agg(F.approx_count_distinct("province_state", rsd).alias("places"))


def approx_heavy_countries(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """Countries holding at least ``share`` of all observation log lines.

    Counts are partial aggregates per country, so the shuffle carries one
    row per country and map task; the grand total is a scalar subquery
    that Spark evaluates once and applies as a constant.
    """
    return spark.sql(
        f"""
        SELECT country_region, count(*) AS lines
        FROM {{log}}
        WHERE country_region IS NOT NULL
        GROUP BY country_region
        HAVING count(*) >= {float(share)!r} * (SELECT count(*) FROM {{log}})
        """,
        log=read_log(spark, tables_dir),
    )
