"""Marts updated from new files, the flat table filled from event files and repaired, and single-file exports."""

import pytest
from lendspark.operators.applications import clean_applications
from lendspark.operators.events import flatten_loan_events
from lendspark.plans.dashboard import export_files
from lendspark.schemas import  FLAT_EVENT_COLUMNS
from tests.rows import applications, event, messages

VALUES = FLAT_EVENT_COLUMNS[:-1]


def sorted_rows(df, *columns):
    return sorted(map(repr, df.select(*columns or df.columns).collect()))


def test_single_file_export_counts_filled_cells(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "csv")
    rows = spark.createDataFrame([("a,\n\"b\" ", 1), ("", None), (None, 3), (" ", None)], "`the text` string, n int")
    rows.repartition(3).write.parquet(source)
    for _ in range(2):
        report = export_files(spark, {"notes": (source, rows.schema)}, target).orderBy("position").collect()
        assert [tuple(r)[:5] for r in report] == [("notes", 1, "the text", 4, 3), ("notes", 2, "n", 4, 2)]
        assert len(list((tmp_path / "csv" / "notes").glob("*.csv"))) == 1
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        export_files(spark, {"none": (str(tmp_path / "empty"), rows.schema)}, target)
