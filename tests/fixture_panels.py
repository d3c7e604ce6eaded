"""A hand-sized set of panels with known answers.

Each line below is a change point: the cumulative value holds from that date
until the series' next line and is 0 before its first; an empty value is
NULL.  The series are expanded to the 16 month ends and 2021-05-02.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pandas as pd

from panelkit import presets

CHANGE_POINTS = """panel,entity,sub,from,value
confirmed,China,a,2020-01-31,10
confirmed,China,a,2020-02-29,30
confirmed,China,b,2020-01-31,5
confirmed,China,b,2021-05-02,9
deaths,China,a,2020-02-29,2
recovered,China,a,2020-02-29,4
recovered,China,a,2020-03-31,25
confirmed,US,a,2020-01-31,100
deaths,US,a,2020-01-31,10
recovered,US,a,2020-01-31,0
confirmed,Chad,a,2020-01-31,5
deaths,Chad,a,2020-01-31,1
recovered,Chad,a,2020-01-31,2
confirmed,Peru,a,2020-01-31,5
deaths,Peru,a,2020-01-31,1
recovered,Peru,a,2020-01-31,3
confirmed,Cuba,a,2020-01-31,5
deaths,Cuba,a,2020-01-31,1
recovered,Cuba,a,2020-01-31,6
confirmed,Spain,a,2020-01-31,7
deaths,Spain,a,2020-01-31,1
confirmed,Iran,a,2020-01-31,5
confirmed,Iran,a,2020-02-29,
confirmed,Iran,a,2020-03-31,9
confirmed,Iran,a,2021-05-02,
deaths,Iran,a,2020-01-31,0
recovered,Iran,a,2020-01-31,0
confirmed_us,Alpha,a,2020-02-29,100
confirmed_us,Alpha,a,2020-03-31,116
confirmed_us,Alpha,a,2020-04-30,216
confirmed_us,Alpha,b,2020-07-31,10
deaths_us,Alpha,a,2020-02-29,50
deaths_us,Alpha,a,2020-03-31,51
deaths_us,Alpha,a,2020-04-30,53
deaths_us,Alpha,a,2020-07-31,58
confirmed_us,Beta,a,2020-03-31,1
confirmed_us,Beta,a,2020-04-30,11
deaths_us,Beta,a,2020-03-31,12
confirmed_us,Gamma,a,2020-01-31,0
deaths_us,Gamma,a,2020-01-31,0
confirmed_us,Delta,a,2020-03-31,10
confirmed_us,Delta,a,2020-04-30,20
deaths_us,Delta,a,2020-02-29,3
deaths_us,Delta,a,2020-03-31,4
deaths_us,Delta,a,2020-04-30,1
confirmed_us,Epsilon,a,2020-03-31,1
deaths_us,Epsilon,a,2020-03-31,10
confirmed_us,Guam,a,2020-03-31,10
deaths_us,Guam,a,2020-03-31,1
"""

DATES = presets.month_ends() + [dt.date(2021, 5, 2)]


def _series():
    out: dict[tuple[str, str, str], list[tuple[dt.date, int | None]]] = {}
    for row in csv.DictReader(io.StringIO(CHANGE_POINTS)):
        key = (row["panel"], row["entity"], row["sub"])
        value = int(row["value"]) if row["value"] != "" else None
        out.setdefault(key, []).append((dt.date.fromisoformat(row["from"]), value))
    return out


def _value_on(points, day):
    current = 0
    for start, v in sorted(points, key=lambda p: p[0]):
        if start <= day:
            current = v
    return current


def write_fixture(folder: str) -> None:
    """Write the five panels as ``<name>.parquet`` files into ``folder``."""
    series = _series()
    tables = {"confirmed_global": [], "deaths_global": [], "recovered_global": [],
              "confirmed_us": [], "deaths_us": []}
    uid = {}
    for (panel, entity, sub), points in sorted(series.items()):
        cells = {f"d_{d:%Y_%m_%d}": _value_on(points, d) for d in DATES}
        if panel.endswith("_us"):
            key = uid.setdefault((entity, sub), 84000000 + len(uid))
            row = {"uid": key, "admin2": sub, "province_state": entity, "country_region": "US"}
            if panel == "deaths_us":
                row["population"] = 1000
            tables[panel].append({**row, **cells})
        else:
            tables[f"{panel}_global"].append({"province_state": sub, "country_region": entity, **cells})
    for name, rows in tables.items():
        df = pd.DataFrame(rows)
        for c in df.columns:
            if c.startswith("d_"):
                df[c] = df[c].astype("Int32")
        df.to_parquet(f"{folder}/{name}.parquet", index=False)
