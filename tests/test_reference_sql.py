"""Each report with reference SQL returns the same multiset of rows as DuckDB at sf0.01."""

import os

import pytest

from lendspark.plans import applications, calls, events, streams, reference_sql, reference_sql_names
from tests.compare import diff_multisets, duck_rows
from tests.conftest import sf_dir

REPORTS = {}
for module in (applications, calls, events, streams):
    for name in dir(module):
        if not name.startswith("_"):
            REPORTS.setdefault(name, getattr(module, name))

# Columns that carry the run time and are not compared.
RUN_TIME_COLUMNS = {"processed_at"}


ODD_DIR = sf_dir("odd")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    tables = sf_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    df = REPORTS[name](spark, tables)
    cols, expected = duck_rows(tables, reference_sql(name))
    assert df.columns == cols
    keep = [i for i, c in enumerate(cols) if c not in RUN_TIME_COLUMNS]
    got = [tuple(r[i] for i in keep) for r in df.collect()]
    want = [tuple(r[i] for i in keep) for r in expected]
    problems = diff_multisets(got, want)
    assert not problems, "\n".join(problems)
