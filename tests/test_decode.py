import datetime as dt

from message_rows import messages_df
from pyspark.sql import functions as F

from loginsight.functions.decode import decode_transactions, decode_wide, resolve_event_time
from loginsight.operators.quarantine import undecodable_messages

# Login payloads made up for the test, including broken ones.
GOOD = ('{"id": 12345678901, "Date": "2024-11-03T08:15:22.123Z", "InstanceCode": "inst_PUB_01", '
        '"InstanceType": "PUB", "User_Id": 1011, "User_Name": "Città di Borgalto ", "Type": "saml", '
        '"AttrSet": "min", "Response_Assertion_AuthnContextClassRef": "https://x.example/L2", '
        '"uniqueIdpIdentity": "ABCD1234", "Extra": 1}')
OFFSET = '{"Date": "2024-11-03 09:15:22.123000+0100", "User_Name": "a"}'
NO_ZONE = '{"Date": "2024-11-03T08:15", "User_Name": "b"}'
QUOTED_ID = '{"id": "17", "User_Id": "1011", "User_Name": "c", "Type": 5}'
BAD_DATE = '{"Date": "0000-00-00 00:00:00", "User_Name": "d"}'
WRONG_CASE = '{"user_name": "e", "ID": 3}'
TRUNCATED = '{"id": 1, "User_Na'
ARRAY = '[{"User_Name": "f"}]'


def decoded(spark, values):
    return decode_transactions(messages_df(spark, values), keep=("offset",)).orderBy("offset").collect()


def test_fields_and_types(spark):
    r = decoded(spark, [GOOD])[0]
    assert r.id == 12345678901
    assert r.event_time == dt.datetime(2024, 11, 3, 8, 15, 22, 123000)
    assert r.tenant == "Città di Borgalto "  # kept exactly, trailing space included
    assert r.tenant_id == 1011
    assert (r.auth_type, r.attr_set, r.idp_identity) == ("saml", "min", "ABCD1234")


def test_time_zones(spark):
    a, b = decoded(spark, [OFFSET, NO_ZONE])
    assert a.event_time == dt.datetime(2024, 11, 3, 8, 15, 22, 123000)
    assert b.event_time == dt.datetime(2024, 11, 3, 8, 15)


def test_bad_fields_are_null_alone(spark):
    q, d, w = decoded(spark, [QUOTED_ID, BAD_DATE, WRONG_CASE])
    assert q.id is None and q.tenant_id is None and q.tenant == "c"
    assert q.auth_type == "5"  # a JSON number in a string field keeps its text
    assert d.event_time is None and d.tenant == "d"
    assert w.tenant is None and w.id is None


def test_not_an_object_gives_all_nulls(spark):
    for r in decoded(spark, [TRUNCATED, ARRAY, ""]):
        assert all(r[c] is None for c in r.asDict() if c != "offset")


def test_only_iso_date_times_are_times(spark):
    texts = ["2024", "2024-11-03", "08:15", "1730621722", "2024-11-03T08:15+01", "2024-02-30T08:15:00", "today"]
    values = ['{"Date": "%s", "User_Name": "a"}' % t for t in texts] + ['{"Date": 1730621722, "User_Name": "a"}']
    assert {(r.event_time, r.tenant) for r in decoded(spark, values)} == {(None, "a")}
    r, = decoded(spark, ['{"Date": "2024-11-03T08:15Z"}'])
    assert r.event_time == dt.datetime(2024, 11, 3, 8, 15)


def test_value_must_be_one_whole_object(spark):
    # Deliberately malformed messages made up for the test.
    broken = ['{"User_Name":"a"} trailing', '{"User_Name":"a"} {"User_Name":"b"}', '{"User_Name":"a"},{"User_Name":"b"}',
              "{'User_Name':'a'}", '{"User_Name":"a"}] [{"User_Name":"b"}', "null", "5", '"a"', "", None]
    assert all(r.tenant is None for r in decoded(spark, broken))
    found = undecodable_messages(messages_df(spark, broken)).collect()
    assert len(found) == len(broken) and {r.reason for r in found} == {"not_object"}
    invalid = messages_df(spark, ["x"]).withColumn("value", F.unhex(F.lit("7B22557365725F4E616D65223A22FF227D")))
    assert decode_transactions(invalid).first().tenant is None
    assert undecodable_messages(invalid).first().reason == "not_object"
    assert decoded(spark, [' {"User_Name": "a"}\n'])[0].tenant == "a"


def test_quarantine(spark):
    msgs = messages_df(spark, [GOOD, TRUNCATED, ARRAY, BAD_DATE, WRONG_CASE])
    bad = {r.offset for r in undecodable_messages(msgs).collect()}
    assert bad == {1, 2, 3, 4}


def test_resolved_time(spark):
    late = ('{"User_Name": "x", "Timestamp_creation": "2024-11-03T08:00:00.000Z", '
            '"Response_IssueInstant": "2024-11-03T08:01:00.000Z"}')
    early = ('{"User_Name": "x", "Timestamp_creation": "2024-11-03T08:00:00.000Z", '
             '"Response_IssueInstant": "2000-01-01T00:00:00.000Z"}')
    rows = resolve_event_time(decode_wide(messages_df(spark, [late, early]), keep=("offset",))).orderBy(
        "offset").collect()
    assert rows[0].event_time == dt.datetime(2024, 11, 3, 8, 1)
    assert rows[1].event_time == dt.datetime(2024, 11, 3, 8, 0)


def test_each_message_is_parsed_once(spark, capsys):
    # Filters on decoded columns must not bring copies of the parse with them.
    from loginsight.operators.quarantine import undecodable_messages

    msgs = spark.createDataFrame([(0, 1, b"k", b"{}")], "partition int, offset bigint, key binary, value binary")
    tx = decode_transactions(msgs, columns=("tenant", "event_time")).where("event_time IS NOT NULL AND tenant <> 'x'")
    for df in (tx.groupBy("tenant").count(), undecodable_messages(msgs)):
        df.explain("extended")
        physical = capsys.readouterr().out.split("== Physical Plan ==")[1]
        assert physical.count("from_json") == 1
