"""Edge cases of the change-envelope and risk-record decoders."""

import pytest
from pyspark.sql import functions as F

from strideflow.functions import codec, text
from strideflow.functions.codec import decode_base64_text, with_float_text
from strideflow.operators import envelopes, graph, risk
from tests.builders import b64, envelope, profile, record, records_df, risk_value


def _feed(spark, values):
    rows = [record(v, i) for i, v in enumerate(values)]
    return envelopes.birth_year_feed(records_df(spark, rows)).collect()


def test_strict_base64(spark):
    df = spark.createDataFrame([("aGk=",), ("aGk",), ("a",), ("!!!",), ("__aGk=",), ("aGk=\n",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(decode_base64_text(F.col("s"))).collect()]
    assert got == ["hi", None, None, None, None, None, "", None]


def test_invalid_utf8_member_is_rejected(spark):
    bad = "w28="  # bytes C3 6F: not UTF-8
    df = spark.createDataFrame([(bad,)], "s string")
    assert df.select(decode_base64_text(F.col("s"))).first()[0] is None


def test_profile_feed_edge_cases(spark):
    ok = b64(profile("a@example.com"))
    values = [
        None, "", "not json", '{"key":"Q3VzdG9tZXI=","zSetEn',           # null, empty, malformed
        envelope([]),                                                       # empty array
        envelope([ok], array="zsetEntries"),                                # lower-case twin only
        envelope([ok, b64(profile("b@example.com"))]),                      # two entries: first wins
        envelope([ok], score_field="Score"),                                # Score spelled differently
        envelope(["a"]), envelope(["!!!"]),                                 # bad base64
        envelope([b64('{"accountId":"AC-1","balance":1.5}')]),              # member of another shape
        envelope([b64(profile("c@example.com"))], set_name="CustomerArchive"),
        envelope([b64(profile(None))]),                                     # no email
        envelope([b64(profile("d@example.com", birth=None))]),             # no birthday
        envelope([b64(profile("e@example.com", birth=""))]),               # empty birthday kept
        envelope([b64(profile("f@example.com", birth="01/03/2001"))]),     # other format kept whole
        envelope([b64("plain-session-token")]),                             # plain text member
    ]
    got = sorted(tuple(r) for r in _feed(spark, values))
    assert got == sorted([("a@example.com", "1950"), ("a@example.com", "1950"),
                          ("c@example.com", "1950"), ("e@example.com", ""), ("f@example.com", "01/03/2001")])


def test_quarantine_reasons(spark):
    values = [None, "", "[1,2]", envelope([]), envelope(["!!!"]), envelope([b64("plain")]),
              envelope([b64(profile(None))]), envelope([b64(profile("x@example.com", birth=None))]),
              envelope([b64(profile("y@example.com"))])]
    rows = [record(v, i) for i, v in enumerate(values)]
    got = {r["offset"]: r["reason"] for r in envelopes.change_rejections(records_df(spark, rows)).collect()}
    assert got == {0: "null_value", 1: "null_value", 2: "bad_json", 3: "no_entries", 4: "bad_member",
                   5: "not_profile", 6: "no_email", 7: "no_birthday"}


def test_risk_feed_keeps_every_record(spark):
    values = [risk_value("a@example.com", 2.5), '{"customer":"a@example.com","score":"2.5"}', "junk", None, "",
              risk_value("b@example.com", None), '{"customer":"c@example.com"}', risk_value("d@example.com", 7)]
    rows = [record(v, i, topic="risk-events") for i, v in enumerate(values)]
    got = [tuple(r) for r in risk.risk_score_feed(records_df(spark, rows)).collect()]
    assert got == [("a@example.com", 2.5), ("a@example.com", None), (None, None), (None, None), (None, None),
                   ("b@example.com", None), ("c@example.com", None), ("d@example.com", 7.0)]


def test_risk_quarantine_and_dates(spark):
    values = [None, "text", '{"score":1.0,"riskDate":"2026-03-02T12:00:00.000Z"}',
              '{"customer":"a@example.com","score":"1.0","riskDate":"2026-03-02T12:00:00.000Z"}',
              risk_value("a@example.com", 1.0, date="2026-03-02 12:00:00.000"),
              '{"customer":"a@example.com","score":1.0,"riskDate":1772452800000}',
              '{"customer":"a@example.com","score":1.0}',
              risk_value("a@example.com", 1.0, date="2026-02-30T12:00:00.000Z"),
              risk_value("a@example.com", 1.0, schemaVersion=2)]
    rows = [record(v, i, topic="risk-events") for i, v in enumerate(values)]
    df = records_df(spark, rows)
    reasons = {r["offset"]: r["reason"] for r in risk.risk_rejections(df).collect()}
    assert reasons == {0: "null_value", 1: "bad_json", 2: "no_customer", 3: "no_score", 4: "bad_date",
                       5: "bad_date", 6: "bad_date", 7: "bad_date"}
    valid = risk.valid_risk_events(df).collect()
    assert [r["offset"] for r in valid] == [8]
    assert valid[0]["risk_ts"].isoformat() == "2026-03-02T12:00:00"


def test_join_is_an_exact_bag_join(spark):
    p = envelope([b64(profile("Sam@Example.com", birth="1963-02-01"))])
    changes = records_df(spark, [record(p, 0), record(p, 1),
                                 record(envelope([b64(profile("x@example.com "))]), 2)])
    scores = records_df(spark, [record(risk_value("Sam@Example.com", 28.5), 0, topic="risk-events"),
                                record(risk_value("sam@example.com", 1.0), 1, topic="risk-events"),
                                record('{"customer":"Sam@Example.com","score":"2.5"}', 2, topic="risk-events"),
                                record(risk_value("x@example.com", 3.0), 3, topic="risk-events")])
    rows = graph.graph_rows(risk.decode_risk_records(scores), envelopes.birth_year_feed(changes))
    got = sorted(((r["customer"], r["score"], r["birthYear"]) for r in rows.collect()), key=repr)
    assert got == sorted([("Sam@Example.com", 28.5, "1963")] * 2 + [("Sam@Example.com", None, "1963")] * 2, key=repr)
    values = sorted(r["value"] for r in graph.keyed_graph_records(rows).collect())
    assert values[0] == '{"customer":"Sam@Example.com","email":"Sam@Example.com","birthYear":"1963"}'
    assert values[-1] == '{"customer":"Sam@Example.com","score":"28.5","email":"Sam@Example.com","birthYear":"1963"}'
    assert set(rows.columns) == {"customer", "score", "email", "birthYear"}


def test_graph_json_escapes_and_keeps_unicode(spark):
    df = spark.createDataFrame([('a"b\\c@example.com', -1.5, 'a"b\\c@example.com', "Zoë\n")],
                               "customer string, score float, email string, birthYear string")
    value = graph.keyed_graph_records(df).first()["value"]
    assert value == '{"customer":"a\\"b\\\\c@example.com","score":"-1.5","email":"a\\"b\\\\c@example.com","birthYear":"Zoë\\n"}'


def test_float_text_is_shortest_and_plain(spark):
    vals = [7.0, -1.5, 28.5, 31375.3, 1e7, 1e-5, 0.1, 2.9, -0.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "f float")
    got = [r["t"] for r in with_float_text(df, "f", "t").collect()]
    assert got == ["7.0", "-1.5", "28.5", "31375.3", "10000000.0", "0.00001", "0.1", "2.9", "-0.0", None]


def test_envelope_round_trip(spark):
    df = spark.createDataFrame([("Customer", profile("r@example.com"), 1.0), ("Ledger", "plain ü", None)],
                               "set_key string, member string, score float")
    enc = envelopes.encode_envelopes(df)
    rows = [record(r["value"], i) for i, r in enumerate(enc.collect())]
    back = envelopes.envelope_entries(records_df(spark, rows)).collect()
    assert sorted((r["set_key"], r["member"], r["score"]) for r in back) == \
        sorted((r["set_key"], r["member"], r["score"]) for r in df.collect())
    assert '"score"' not in enc.where("set_key = 'Ledger'").first()["value"]


def test_salted_join_keeps_every_pair_once(spark, data_root):
    from strideflow.sources import tables
    from tests.frames import spark_rows

    base = f"{data_root}/sf0.01"
    scores = risk.decode_risk_records(tables.risk_feed(spark, base))
    profs = envelopes.birth_year_feed(tables.change_log(spark, base))
    plain = graph.graph_rows(scores, profs)
    salted = graph.graph_rows(scores, profs, salt_buckets=8)
    assert spark_rows(salted) == spark_rows(plain)


@pytest.mark.parametrize("value,customer,score", [
    ('{"customer":"a","score":1.5}', "a", 1.5),
    ('{"customer":"a","score":1.5} more', None, None),
    ('{"customer":"a","score":1.5},{"customer":"b","score":2}', None, None),
    ('{"customer":"a","score":"NaN"}', "a", None),
    ('{"customer":"a","score":"Infinity"}', "a", None),
])
def test_only_whole_json_objects_are_events(spark, value, customer, score):
    """Made-up values: text after the object spoils it, quoted numbers are no scores."""
    row = risk.decode_risk_records(records_df(spark, [record(value, 0)])).first()
    assert (row["customer"], row["score"]) == (customer, score)


def test_a_final_line_feed_is_not_ignored(spark):
    df = spark.createDataFrame([("aGk\n", "1950\n", "1/2/2001\n")], "b string, y string, d string")
    row = df.select(codec.decode_base64_text(df.b), text.four_digit_year(df.y), text.birthday_format(df.d)).first()
    assert tuple(row) == (None, None, "other")


@pytest.mark.parametrize("after", ["]", "] junk", "}", " {}", ",{}", ",{}] junk", ',{"_end":1}]', ",", "x"])
def test_nothing_may_follow_the_json_object(spark, after):
    event = record(risk_value("a@example.com", 2.5) + after, 0, topic="risk-events")
    whole = envelope([b64(profile("a@example.com"))])
    member = envelope([b64(profile("a@example.com") + after)])
    assert [tuple(r) for r in risk.risk_score_feed(records_df(spark, [event])).collect()] == [(None, None)]
    assert [r["reason"] for r in risk.risk_rejections(records_df(spark, [event])).collect()] == ["bad_json"]
    assert _feed(spark, [whole + after, member]) == []
    reasons = envelopes.change_rejections(records_df(spark, [record(whole + after, 0), record(member, 1)])).collect()
    assert {r["offset"]: r["reason"] for r in reasons} == {0: "bad_json", 1: "not_profile"}


def test_white_space_and_other_fields_are_no_fault(spark):
    event = record(" \n" + risk_value("a@example.com", 2.5, more=[{"x": "]"}]) + "\t ", 0, topic="risk-events")
    assert [tuple(r) for r in risk.risk_score_feed(records_df(spark, [event])).collect()] == [("a@example.com", 2.5)]
