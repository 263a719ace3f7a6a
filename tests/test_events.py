import datetime as dt

from lendspark.operators import charts
from lendspark.operators import events as ops
from lendspark.schemas import FLAT_EVENT_COLUMNS
from tests.rows import event, messages


def flat_rows(spark, values):
    return ops.flatten_loan_events(messages(spark, values)).collect()


def test_blank_payloads_give_no_row(spark):
    assert flat_rows(spark, [None, "", "   ", "\t\r\n"]) == []


def test_non_objects_give_one_row_of_nulls(spark):
    truncated = event()[:60]
    rows = flat_rows(spark, ["{bad", "null", "42", "{}", "[]", f"[{event()}]", truncated])
    assert len(rows) == 7
    for r in rows:
        assert r.application_id is None and r.customer_id is None and r.loan_amount is None
        assert r.document_type is None and r.documents_count == -1
        assert r.kafka_topic == "loan-events"


def test_truncated_payload_same_in_every_projection(spark):
    msgs = messages(spark, [event()[:150]])
    assert ops.flatten_loan_events(msgs).first().application_id is None
    assert ops.flatten_loan_events(msgs).select("application_id").first().application_id is None


def test_wrong_typed_field_is_null_alone(spark):
    values = [event(loan={"amount": "x", "term_months": 12}), event(loan={"amount": 1500.5, "term_months": 12}),
              event(loan={"amount": 3000000000, "term_months": 12})]
    for r in flat_rows(spark, values):
        assert r.loan_amount is None and r.loan_term_months == 12 and r.application_id == "loan_1"


def test_documents_explode(spark):
    three = [{"type": t, "status": "verified"} for t in ("passport", "income_statement", "bank_statement")]
    import json
    no_docs = json.loads(event())
    del no_docs["documents"]
    rows = flat_rows(spark, [event(documents=three), event("loan_2", documents=[]), json.dumps(no_docs)])
    assert [(r.application_id, r.document_type, r.documents_count) for r in rows] == [
        ("loan_1", "passport", 3), ("loan_1", "income_statement", 3), ("loan_1", "bank_statement", 3),
        ("loan_2", None, 0), ("loan_1", None, -1)]


def test_submitted_at_zones(spark):
    cases = {"2026-05-01T10:15:11+0300": dt.datetime(2026, 5, 1, 7, 15, 11),
             "2026-05-01T10:15:11+03": dt.datetime(2026, 5, 1, 7, 15, 11),
             "2026-05-01T10:15:11Z": dt.datetime(2026, 5, 1, 10, 15, 11),
             "2026-05-01T10:15:11+03:00": None, "2026-05-01T10:15:11.250Z": None, "2026-05-01T10:15:11": None}
    rows = flat_rows(spark, [event(submitted_at=k) for k in cases])
    assert [r.submitted_at for r in rows] == list(cases.values())


def test_flat_schema_and_metadata(spark):
    df = ops.flatten_loan_events(messages(spark, [event()], partition=3, first_offset=41))
    assert df.columns == FLAT_EVENT_COLUMNS
    r = df.first()
    assert (r.kafka_partition, r.kafka_offset, r.region_code) == (3, 41, "DE-BE")
    assert r.processed_at is not None


def test_charts_count_applications_once(spark):
    three = [{"type": t, "status": "verified"} for t in ("passport", "income_statement", "bank_statement")]
    flat = ops.flatten_loan_events(messages(spark, [event(documents=three), "{bad"]))
    assert {r.scoring_risk_level: r.applications_count for r in charts.events_by_risk(flat).collect()} == \
        {"medium": 1, None: 0}
    assert {r.document_status: r.documents_count for r in charts.documents_by_status(flat).collect()} == \
        {"verified": 3, None: 0}


def test_strict_flatten_splits_every_message_once(spark):
    values = [event(), event(loan={"amount": "x", "term_months": 1}), "42", "{bad", "  ", None, "{}",
              event(application_id=5), event(customer={"customer_id": "c", "region": True}),
              event(documents=[{"type": ["passport"], "status": "verified"}]), event(notes='"type": 5'),
              event(customer=None, documents=None)]
    flat, quarantine = ops.flatten_loan_events_strict(messages(spark, values))
    assert sorted(r.kafka_offset for r in flat.collect()) == [0, 6, 10, 11]
    assert sorted(r.kafka_offset for r in quarantine.collect()) == [1, 2, 3, 7, 8, 9]


def test_latest_event_prefers_time_then_partition_then_offset(spark):
    t0 = dt.datetime(2026, 5, 2, 12, 0, 0)
    m = (messages(spark, [event(decision_status="a")], partition=0, first_offset=5, timestamp=t0)
         .unionByName(messages(spark, [event(decision_status="b")], partition=1, first_offset=1, timestamp=t0))
         .unionByName(messages(spark, [event(decision_status="c")], partition=1, first_offset=0, timestamp=t0))
         .unionByName(messages(spark, [event(decision_status="old")], partition=2, first_offset=9,
                               timestamp=t0 - dt.timedelta(seconds=1))))
    r = ops.latest_event_per_application(m).collect()
    assert [(x.decision_status, x.kafka_partition, x.kafka_offset) for x in r] == [("b", 1, 1)]


def test_late_events_threshold(spark):
    t = dt.datetime(2026, 5, 2, 10, 15, 11)
    values = [event(submitted_at="2026-05-01T10:15:11Z"), event(submitted_at="2026-05-01T10:15:10Z"),
              event(submitted_at="bad")]
    rows = ops.late_events_report(messages(spark, values, timestamp=t)).collect()
    assert [(r.kafka_offset, r.lag_seconds) for r in rows] == [(1, 86401)]


def test_replays_and_offset_summary(spark):
    same = event()
    m = messages(spark, [same, same, event(decision_status="rejected"), event("loan_2"), None])
    r = ops.message_replays(m).collect()
    assert [(x.application_id, x.messages_count, x.distinct_payloads) for x in r] == [("loan_1", 3, 2)]
    s = ops.topic_offset_summary(m.where("offset != 2")).first()
    assert (s.messages_count, s.min_offset, s.max_offset, s.missing_offsets, s.null_values) == (4, 0, 4, 1, 1)


def test_offset_range(spark):
    m = messages(spark, [event()] * 5, partition=0).unionByName(messages(spark, [event()] * 5, partition=1))
    assert ops.offset_range(m, (1, 3)).count() == 4
    assert ops.offset_range(m, {1: (0, 5)}).count() == 5


def test_document_verification_uses_latest_message(spark):
    t0 = dt.datetime(2026, 5, 2, 12, 0, 0)
    old = [{"type": "passport", "status": "verified"}]
    new = [{"type": "passport", "status": "verified"}, {"type": "bank_statement", "status": "pending"},
           {"type": "utility_bill", "status": None}]
    m = (messages(spark, [event("loan_1", documents=old)], 0, 0, t0 - dt.timedelta(hours=1))
         .unionByName(messages(spark, [event("loan_1", documents=new), event("loan_2", documents=old),
                                       event("loan_3", documents=[])], 0, 1, t0)))
    got = {r.application_id: (r.documents_count, r.verified_documents, r.pending_documents,
                              r.rejected_documents, r.all_verified)
           for r in ops.document_verification(ops.parsed_messages(m)).collect()}
    assert got == {"loan_1": (3, 1, 1, 0, False), "loan_2": (1, 1, 0, 0, True), "loan_3": (0, 0, 0, 0, False)}


def test_event_risk_level_mismatches(spark):
    values = [event(scoring={"score": 700, "risk_level": "medium"}), event(scoring={"score": 700, "risk_level": "low"}),
              event(scoring={"score": None, "risk_level": "low"}), event(scoring={"score": 500, "risk_level": "High"})]
    got = [(r.kafka_offset, r.expected_risk_level) for r in ops.event_risk_level_mismatches(
        ops.parsed_messages(messages(spark, values))).collect()]
    assert got == [(1, "medium"), (3, "high")]


def test_fixed_clock_for_processed_at(spark):
    from lendspark.functions.messages import processed_at
    clock = dt.datetime(2026, 5, 3, 0, 0, 0)
    rows = ops.flatten_loan_events(messages(spark, [event()]), processed_at(clock)).collect()
    assert [r.processed_at for r in rows] == [clock]


def test_text_fields_with_other_values_are_null_however_their_names_are_written(spark):
    values = ['{"application_id": 5, "decision_status": "5"}', r'{"\u0061pplication_id": 5, "decision_status": "true"}',
              '{"application_id": "a", "customer": {"region": [1]}, "documents": [{"type": true, "status": "-1e5"}]}']
    got = ops.flatten_loan_events(messages(spark, values)).orderBy("kafka_offset").collect()
    assert [(r.application_id, r.decision_status, r.region_code, r.document_type, r.document_status) for r in got] == [
        (None, "5", None, None, None), (None, "true", None, None, None), ("a", None, None, None, "-1e5")]
