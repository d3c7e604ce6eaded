"""Each report with a SQL statement beside its code equals that SQL run by DuckDB.

The SQL is an independent statement of what the report returns.  The check
runs on the small tables and on the dirty copy that carries NULLs, repeated
rows and repeated keys.
"""

import importlib
import pkgutil
from pathlib import Path

import pytest

import panelkit.plans
import panelkit.streaming
from compare import assert_same_rows, duck


def _reports():
    found = {}
    for pkg in (panelkit.plans, panelkit.streaming):
        folder = Path(pkg.__file__).parent
        for info in pkgutil.iter_modules([str(folder)]):
            module = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for sql in folder.glob("*.sql"):
                fn = getattr(module, sql.stem, None)
                if callable(fn):
                    found[sql.stem] = (fn, sql.read_text())
    return found


REPORTS = _reports()


def _is_ordered(sql: str) -> bool:
    tail = sql.strip().upper().rsplit(")", 1)[-1]
    return "ORDER BY" in tail


def test_every_sql_file_has_a_report():
    files = {p.stem for pkg in (panelkit.plans, panelkit.streaming)
             for p in Path(pkg.__file__).parent.glob("*.sql")}
    assert files == set(REPORTS)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, scratch, tables, name):
    fn, sql = REPORTS[name]
    folder = f"{data_root}/{tables}"
    kwargs = {}
    if "output_dir" in fn.__code__.co_varnames:
        kwargs["output_dir"] = f"{scratch}/out"
    if "table_dir" in fn.__code__.co_varnames:
        kwargs["table_dir"] = f"{scratch}/table"
    df = fn(spark, folder, **kwargs)
    con = duck(folder)
    want = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert_same_rows(df.collect(), want, ordered=_is_ordered(sql))
