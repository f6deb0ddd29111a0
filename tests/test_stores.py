import datetime as dt

from loginsight.operators import aliases

D = dt.datetime(2024, 12, 2, 8, 0)


def test_alias_names(spark):
    words = spark.createDataFrame(
        [("left", 1, "bold blue"), ("left", 2, "Àlto"), ("right", 1, "De Santo"), ("right", 1, "De Santo")],
        "list_name string, word_no bigint, word string")
    got = {(r.left_no, r.right_no): r.name for r in aliases.alias_name(words).collect()}
    assert got == {(1, 1): "boldblue_desanto", (2, 1): "àlto_desanto"}


def test_pseudonyms_stable_and_distinct(spark):
    words = spark.createDataFrame(
        [("left", i, f"adj{i}") for i in range(3)] + [("right", i, f"Name {i}") for i in range(2)],
        "list_name string, word_no bigint, word string")
    tenants = spark.createDataFrame([(f"tenant {i}",) for i in range(30)] + [(None,)], "tenant string")
    a = {r[0]: r[1] for r in aliases.pseudonymize_tenants(tenants, words, "s").collect()}
    b = {r[0]: r[1] for r in aliases.pseudonymize_tenants(tenants.repartition(7), words, "s").collect()}
    assert a == b
    named = [v for k, v in a.items() if k is not None]
    assert len(set(named)) == len(named) == 30
