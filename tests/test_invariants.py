"""Laws that hold on every input, checked on the sf0.01 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from lendspark.operators import charts, marts
from lendspark.operators.applications import clean_applications, split_quarantine
from lendspark.operators.events import flatten_loan_events, parsed_messages
from lendspark.sources.tables import read_table
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


def tables(folder):
    path = sf_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_and_marts_keep_every_row(spark, folder):
    raw = read_table(spark, tables(folder), "applications")
    n = raw.count()
    clean = clean_applications(raw)
    assert clean.count() == n
    assert clean.where("is_approved + is_rejected + is_manual_review > 1").count() == 0
    for mart in (marts.agg_by_region_product, marts.agg_by_day, marts.agg_by_channel, marts.agg_by_month):
        totals = mart(clean).agg(F.sum("applications_count"), F.sum("approved_count")).first()
        assert totals[0] == n
        assert totals[1] == clean.agg(F.sum("is_approved")).first()[0]
    usable, quarantined = split_quarantine(raw)
    assert usable.count() + quarantined.count() == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_flat_rows_follow_document_counts(spark, folder):
    messages = read_table(spark, tables(folder), "loan_messages")
    parsed = parsed_messages(messages)
    expected = parsed.agg(F.sum(F.greatest("documents_count", F.lit(1)))).first()[0]
    flat = flatten_loan_events(messages)
    assert flat.count() == expected
    with_id = flat.where("application_id is not null").count()
    assert charts.documents_by_status(flat).agg(F.sum("documents_count")).first()[0] == with_id
