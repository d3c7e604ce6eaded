"""Reports written as Spark SQL over named views of the panels.

``spark.sql`` binds DataFrames to names for the duration of one statement,
so a report can be stated in SQL without registering session-wide temp
views that could clash with the caller's.  Catalyst plans the statement
exactly like the DataFrame form: the day column is pruned at the scan and
each panel is aggregated before the joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelkit import presets
from panelkit.functions.dates import date_columns
from panelkit.plans.common import world_panels

ACTIVE_CASES_STATEMENT = """
WITH c AS (SELECT country_region, sum(CAST({day} AS BIGINT)) AS total FROM {{confirmed}} WHERE country_region IS NOT NULL GROUP BY country_region),
     d AS (SELECT country_region, sum(CAST({day} AS BIGINT)) AS total FROM {{deaths}} WHERE country_region IS NOT NULL GROUP BY country_region),
     r AS (SELECT country_region, sum(CAST({day} AS BIGINT)) AS total FROM {{recovered}} WHERE country_region IS NOT NULL GROUP BY country_region)
SELECT c.country_region AS Country, c.total - d.total - r.total AS Infected
FROM c JOIN d ON c.country_region = d.country_region
       JOIN r ON c.country_region = r.country_region
ORDER BY Infected DESC NULLS LAST, Country
"""


def active_cases_by_sql(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Active cases per country on ``as_of``, stated in SQL over the three world panels."""
    panels = world_panels(spark, tables_dir)
    day = date_columns(panels["confirmed"], [as_of])[0][1]
    for p in panels.values():
        date_columns(p, [as_of])
    return spark.sql(ACTIVE_CASES_STATEMENT.format(day=f"`{day}`"), **panels)
