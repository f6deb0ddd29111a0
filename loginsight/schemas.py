"""Declared schemas: wire field names, their types and our column names.

Nothing is inferred; every field is nullable and applied on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a transaction message: (wire name, our name, type).
TX_FIELDS = (
    ("id", "id", T.LongType()),
    ("Date", "event_time", T.TimestampType()),
    ("InstanceCode", "instance_code", T.StringType()),
    ("InstanceType", "instance_type", T.StringType()),
    ("User_Id", "tenant_id", T.LongType()),
    ("User_Name", "tenant", T.StringType()),
    ("Type", "auth_type", T.StringType()),
    ("AttrSet", "attr_set", T.StringType()),
    ("Response_Assertion_AuthnContextClassRef", "auth_level", T.StringType()),
    ("uniqueIdpIdentity", "idp_identity", T.StringType()),
)

TX_COLUMNS = tuple(name for _, name, _ in TX_FIELDS)
TX_RENAME = {wire: name for wire, name, _ in TX_FIELDS}

# The 25-field record of the development notebook, output under its wire names.
_LONG = ("ID", "Log_Id", "User_Id", "ApplicationId", "Transaction_Id")
_TIME = (
    "InsertTimestamp",
    "Timestamp_creation",
    "Timestamp_discovery",
    "Timestamp_profile",
    "AuthnRequest_IssueInstant",
    "Response_IssueInstant",
)
_TEXT = (
    "InstanceCode",
    "InstanceType",
    "User_Name",
    "Success",
    "Type",
    "VersionApi",
    "ServiceName",
    "AttrSet",
    "AttrClass",
    "AuthnRequest_Issuer",
    "Response_Assertion_AuthnContextClassRef",
    "Response_Assertion_AttributeStatement",
    "Response_Issuer",
    "uniqueIdpIdentity",
)
WIDE_FIELDS = (
    tuple((n, T.LongType()) for n in _LONG)
    + tuple((n, T.TimestampType()) for n in _TIME)
    + tuple((n, T.StringType()) for n in _TEXT)
)

# A message on the count topic.
COUNT_FIELDS = (
    ("Date", "bucket", T.TimestampType()),
    ("User_Name", "tenant", T.StringType()),
    ("TransactionsCount", "n", T.LongType()),
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PUSHED_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

COUNT_TOPIC_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
