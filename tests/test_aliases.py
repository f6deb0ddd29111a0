import datetime as dt

import pytest

from loginsight.operators.aliases import anonymized_logins, pseudonymize_tenants

TENANTS = ["a", "A", "a ", "", "x_y", "é"]


@pytest.fixture(scope="module")
def words(spark):
    rows = [("left", 0, "calm"), ("left", 1, "very old"), ("right", 0, "Rossi"), ("right", 1, "Moro")]
    return spark.createDataFrame(rows, "list_name string, word_no bigint, word string")


def aliases(spark, words, deny=(), salt="s"):
    tenants = spark.createDataFrame([(t,) for t in [*TENANTS, None]], "tenant string")
    return {r.tenant: r.alias for r in pseudonymize_tenants(tenants, words, salt, deny).collect()}


def test_aliases_are_distinct_and_stable(spark, words):
    got = aliases(spark, words)
    assert set(got) == set(TENANTS) and len(set(got.values())) == len(TENANTS)
    assert got == aliases(spark, words)
    assert not set(got.values()) & set(aliases(spark, words, salt="t").values())
    assert all(a == a.lower() and " " not in a for a in got.values())


def test_denied_names_move_only_their_own_tenants(spark, words):
    free = aliases(spark, words)
    deny = ["calm_rossi", "veryold_rossi", "calm_moro"]
    got = aliases(spark, words, deny)
    assert set(got) == set(TENANTS)
    assert all(a.startswith("veryold_moro_") for a in got.values())
    some = aliases(spark, words, deny[:1])
    assert {t for t in TENANTS if some[t] != free[t]} == {t for t in TENANTS if free[t].startswith("calm_rossi_")}
    with pytest.raises(ValueError):
        aliases(spark, words, [*deny, "veryold_moro"])


def test_anonymized_logins_keep_all_rows(spark, words):
    # Logins made up for the test.
    rows = [(1, dt.datetime(2024, 1, 1), 7, "a", "ABCD123"), (2, None, None, "a", "ABCD"), (3, None, 8, None, None), (4, None, 8, "", "")]
    logins = spark.createDataFrame(rows, "id bigint, Date timestamp, User_Id bigint, User_Name string, uniqueIdpIdentity string")
    got = {r.id: r for r in anonymized_logins(logins, words, "s").collect()}
    names = aliases(spark, words)
    assert [got[i].User_Name for i in (1, 2, 3, 4)] == [names["a"], names["a"], None, names[""]]
    assert [got[i].uniqueIdpIdentity for i in (1, 2, 3, 4)] == ["ABCD*********", "ABCD", None, ""]
    assert {r.User_Id for r in got.values()} == {None} and got[1].Date == dt.datetime(2024, 1, 1)
