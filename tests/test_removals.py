"""Removing an organisation's customers. All records are made up for the tests."""

from strideflow.operators import envelopes, removal, sorted_sets
from strideflow.plans import removals
from strideflow.sources import tables
from tests.builders import b64, envelope, profile, record, records_df
from tests.frames import spark_rows

DOMAIN = "example.net"


def test_addresses_of_the_domain(spark):
    texts = {"a@example.net": True, "x A@EXAMPLE.NET>": True, '{"e":"a@example.net"}': True, "a@example.network": False,
             "a@example.net.au": False, "a@example.net-work": False, "a@mail.example.net": False, "example.net": False,
             "a@exampleXnet": False, "": False, None: False}
    rows = spark.createDataFrame(list(texts.items()), "text string, expected boolean")
    assert rows.where(removal.names_domain(rows.text, DOMAIN) != rows.expected).collect() == []


def test_entries_are_cut_out_and_the_rest_stays(spark):
    stays, goes = b64(profile("a@example.org")), b64(profile("b@example.net"))
    both = envelope([stays, goes], scores=[1.0, 2.0])
    odd_form = ('{ "key" : "Qw==", "extra":{"x":[1, 2]}, "zSetEntries" : [ {"element":"%s", "score":1.50, "more":"]"} , {"element":"%s"}],'
                '"zsetEntries":[{"element":"%s"}], "score":1e3 }')
    cases = [(both, "rewritten"), (envelope([goes]), "removed"), (envelope([stays]), "kept"), (envelope([]), "kept"),
             (envelope(["not base64!", stays]), "rewritten"), (envelope(["not base64!"]), "removed"), (None, "kept"), ("", "kept"),
             ("plain text", "removed"), (odd_form % (stays, goes, goes), "rewritten"), (envelope([goes], array="zsetEntries"), "removed"),
             ('{"key":"Qw==","zSetEntries":[null]}', "removed"), ('{"key":"Qw=="}', "kept")]
    records = records_df(spark, [record(value, n) for n, (value, _) in enumerate(cases)])
    judged = removal.judged_envelopes(records, DOMAIN)
    found = {r["offset"]: r for r in judged.collect()}
    assert [found[n]["outcome"] for n in range(len(cases))] == [outcome for _, outcome in cases]
    assert found[0]["value"].decode() == envelope([stays], scores=[1.0])
    assert found[9]["value"].decode() == ('{"key":"Qw==","extra":{"x":[1,2]},"zSetEntries":'
                                          '[{"element":"%s","score":1.5,"more":"]"}],"zsetEntries":[],"score":1000.0}' % stays)
    assert all(bytes(found[n]["value"]) == cases[n][0].encode() for n in (2, 3, 12))
    left = judged.where("outcome != 'removed'").drop("outcome")
    assert {r["outcome"] for r in removal.judged_envelopes(left, DOMAIN).collect()} == {"kept"}


def test_second_removal_finds_nothing_and_other_members_stay(spark, data_root, tmp_path):
    base, once, twice = f"{data_root}/odd", str(tmp_path / "once"), str(tmp_path / "twice")
    account = removals.remove_domain(spark, base, once, DOMAIN).collect()
    assert {r["source"] for r in account if r["outcome"] == "removed"} == {"change_log", "risk_feed", "assessment_scores", "step_events"}
    assert {r["outcome"] for r in removals.remove_domain(spark, once, twice, DOMAIN).collect()} == {"kept"}
    contents = lambda folder: sorted_sets.sorted_set_contents(envelopes.envelope_entries(tables.change_log(spark, folder))).drop("rank")
    before = contents(base)
    assert spark_rows(contents(once)) == spark_rows(before.where(~removal.names_domain(before.member, DOMAIN)))
    for name in ("change_log", "risk_feed", "assessment_scores", "step_events"):
        assert tables.load_table(spark, once, name).schema == tables.load_table(spark, base, name).schema
