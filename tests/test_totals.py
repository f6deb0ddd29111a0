import json

from message_rows import messages_df
from loginsight.functions.decode import decode_transactions
from loginsight.operators import totals

# Logins made up for the test: test identities, NULLs, case and space variants.
ROWS = [
    {"User_Name": "a", "uniqueIdpIdentity": "ABCD1", "Type": "saml"},
    {"User_Name": "a", "uniqueIdpIdentity": "ABCD2", "Type": "saml"},
    {"User_Name": "a", "uniqueIdpIdentity": "UII_9", "Type": "oidc"},
    {"User_Name": "a", "uniqueIdpIdentity": "uii_9", "Type": None},
    {"User_Name": "a", "uniqueIdpIdentity": "TENV1"},
    {"User_Name": "a", "uniqueIdpIdentity": ""},
    {"User_Name": "a", "uniqueIdpIdentity": "AB"},
    {"User_Name": "a ", "uniqueIdpIdentity": None},
    {"User_Name": "A", "uniqueIdpIdentity": "ABCD"},
]


def tx(spark, extra=()):
    values = [json.dumps(r) for r in ROWS] + list(extra)
    return decode_transactions(messages_df(spark, values))


def test_idp_totals(spark):
    got = {(r.tenant, r.prefix): r.n for r in totals.idp_totals(tx(spark)).collect()}
    assert got == {("a", "ABCD"): 2, ("a", "uii_"): 1, ("a", ""): 1, ("a", "AB"): 1, ("A", "ABCD"): 1}


def test_count_by_keeps_null_groups(spark):
    got = {(r.tenant, r.auth_type): r.n for r in totals.count_by(tx(spark, ["not json"]), "auth_type").collect()}
    assert got == {("a", "saml"): 2, ("a", "oidc"): 1, ("a", None): 4, ("a ", None): 1, ("A", None): 1,
                   (None, None): 1}


def test_dimension_totals_sum_to_messages(spark):
    d = totals.dimension_totals(tx(spark))
    per = {(r.tenant, r.dimension): r.n for r in d.groupBy("tenant", "dimension").sum("n")
           .withColumnRenamed("sum(n)", "n").collect()}
    for dim in ("auth_type", "instance_type", "attr_set", "auth_level"):
        assert per[("a", dim)] == 7 and per[("a ", dim)] == 1 and per[("A", dim)] == 1
    assert per[("a", "idp")] == 5


def test_distinct_tenants_exact(spark):
    got = {r.tenant for r in totals.distinct_tenants(tx(spark, ["[]"])).collect()}
    assert got == {"a", "a ", "A", None}
