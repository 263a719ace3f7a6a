import os

import pytest

from lendspark.operators.applications import clean_applications
from lendspark.schemas import APPLICATION_COLUMNS, CLEAN_SCHEMA
from lendspark.sources.parquet import (
    overwrite_partitions,
    read_committed_parts,
    read_date_range,
    union_by_name,
    union_parts,
    write_partitioned,
)
from tests.rows import applications

HEADER = ",".join(APPLICATION_COLUMNS)
DIRTY_LINES = [
    "app_1,2026-05-01 10:00:00,cust_1,DE-BE,cash_loan,1000.0,12,700,medium,approved,1000.0,web,True,10.5",
    "app_2,2026-05-01 10:00:00,cust_1,DE-BE,cash_loan,n/a,1.0,oops,medium,approved,€5000,web,yes,12 000",
    "app_3,2026-05-01",
    'app_4,x,"cust, quoted","say ""hi""",p,1e3,+5,-7,low,rejected,0,web,FALSE,1,extra,cells',
    "",
    " app_5 ,x,c,r,p,,,,,,,,,\r",
]


def test_committed_parts_and_empty_folder(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(Exception):
        read_committed_parts(spark, str(empty), CLEAN_SCHEMA)


def test_union_parts_fills_missing_columns(spark, tmp_path):
    clean = clean_applications(applications(spark, {"application_id": "old"}, {"application_id": "new"}))
    folder = str(tmp_path / "parts")
    clean.where("application_id = 'old'").select(*APPLICATION_COLUMNS).write.parquet(folder)
    clean.where("application_id = 'new'").write.mode("append").parquet(folder)
    rows = {r.application_id: r for r in union_parts(spark, folder, CLEAN_SCHEMA.fieldNames()).collect()}
    assert rows["old"].event_date is None and rows["new"].is_approved == 1
    merged = union_by_name(clean.select("application_id"), clean.select("application_id", "event_date"))
    assert merged.columns == ["application_id", "event_date"] and merged.count() == 4


def test_partitioned_write_and_overwrite(spark, tmp_path):
    import datetime as dt
    raw = applications(spark, *[{"application_id": f"{d}-{i}", "event_time": f"2026-05-0{d} 10:00:00"}
                                for d in (1, 2, 3) for i in range(2)], {"event_time": "bad"})
    clean = clean_applications(raw)
    path = str(tmp_path / "by_date")
    write_partitioned(clean, path, ["event_date"])
    week = read_date_range(spark, path, "event_date", dt.date(2026, 5, 2), dt.date(2026, 5, 3), CLEAN_SCHEMA)
    assert week.count() == 4
    assert "PartitionFilters: [isnotnull(event_date" in week._jdf.queryExecution().executedPlan().toString()
    overwrite_partitions(clean.where("event_date = '2026-05-03'").limit(1), path, ["event_date"])
    after = spark.read.parquet(path)
    assert after.where("event_date = '2026-05-03'").count() == 1
    assert after.where("event_date = '2026-05-01'").count() == 2
    assert after.where("event_date is null").count() == 1


def brute_force_csv_row(line: str) -> tuple:
    """One application row by the ingest rules, written out by hand."""
    import re
    cells, cell, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cell.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cell.append(ch)
        elif ch == '"' and not cell:
            quoted = True
        elif ch == ",":
            cells.append("".join(cell))
            cell = []
        else:
            cell.append(ch)
        i += 1
    cells.append("".join(cell))
    cells = (cells + [""] * 14)[:14]

    def integer(t):
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31 else None

    def double(t):
        ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
        return float(t) if ok else None

    def boolean(t):
        return {"true": True, "false": False}.get(t.lower())

    kinds = "ssssSdiissdsbd"
    out = []
    for kind, t in zip(kinds, cells):
        if t == "":
            out.append(None)
        elif kind in "sS":
            out.append(t)
        else:
            out.append({"d": double, "i": integer, "b": boolean}[kind](t))
    return tuple(out)
