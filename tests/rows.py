"""Builders for small invented inputs."""

from __future__ import annotations

import datetime as dt

from lendspark.schemas import APPLICATION_SCHEMA, CALL_SCHEMA, MESSAGE_SCHEMA

APP_DEFAULTS = dict(application_id="app_1", event_time="2026-05-01 10:00:00", customer_id="cust_1",
                    region_code="DE-BE", product_type="cash_loan", requested_amount=1000.0, term_months=12,
                    credit_score=700, risk_level="medium", decision_status="approved", approved_amount=1000.0,
                    channel="web", employee_review_flag=False, processing_time_sec=10.0)


def applications(spark, *overrides: dict):
    rows = [tuple({**APP_DEFAULTS, **o}[f.name] for f in APPLICATION_SCHEMA.fields) for o in overrides]
    return spark.createDataFrame(rows, APPLICATION_SCHEMA)


CALL_DEFAULTS = dict(call_id="call_1", call_time="2026-05-01 10:00:00", client_id="client_1", region_code="DE-BE",
                     campaign_type="cash_loan", call_status="answered", client_response="interested",
                     duration_sec=100, follow_up_required=True)


def calls(spark, *overrides: dict):
    rows = [tuple({**CALL_DEFAULTS, **o}[f.name] for f in CALL_SCHEMA.fields) for o in overrides]
    return spark.createDataFrame(rows, CALL_SCHEMA)


BROKER_TIME = dt.datetime(2026, 5, 2, 12, 0, 0)


def messages(spark, values: list, partition: int = 0, first_offset: int = 0, timestamp=BROKER_TIME):
    """Topic records with the given values (str, bytes or None) at consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        value = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((b"k", value, "loan-events", partition, first_offset + i, timestamp, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def event(application_id="loan_1", documents=None, **fields) -> str:
    import json
    body = {
        "application_id": application_id,
        "customer": {"customer_id": "cust_1", "region": "DE-BE"},
        "loan": {"amount": 5000, "term_months": 12},
        "scoring": {"score": 700, "risk_level": "medium"},
        "documents": documents if documents is not None else [{"type": "passport", "status": "verified"}],
        "decision_status": "approved",
        "submitted_at": "2026-05-01T10:15:11Z",
    }
    body.update(fields)
    return json.dumps(body)
