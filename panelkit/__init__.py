"""panelkit: Spark-native analytics over cumulative case-count panels.

Cumulative panels hold running totals by place and date (confirmed cases,
deaths, recoveries).  panelkit reads them as wide tables (one column per day)
or as the raw observation log, rolls them up by country or state, turns running
totals into daily, weekly or monthly increments, and builds reports such as
active-case rankings, regional recovery balances and state death rates.

Everything is expressed with the DataFrame API so that Catalyst prunes
columns, pushes filters into the Parquet scan and plans partial aggregation;
Python only builds plans except for two small per-series helpers
(isotonic repair and curve fitting) that run inside Arrow-batched tasks.

Sub-packages:
    sources    -- readers and writers (Parquet tables, CSV panels, CSV export)
    functions  -- column expressions (date parsing, ratios, rounding, means)
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- the reports, each a function of (spark, tables_dir, ...)
    streaming  -- Structured Streaming jobs over the observation log
"""

__version__ = "0.1.0"
