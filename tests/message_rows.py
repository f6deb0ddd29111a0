"""Topic messages made up for the tests."""

import datetime as dt


def messages_df(spark, values, tenant_keys=None):
    """Topic rows (key, value, partition, offset, ...) around the given JSON texts."""
    rows = []
    for i, v in enumerate(values):
        key = (tenant_keys[i] if tenant_keys else "t").encode()
        rows.append((key, None if v is None else v.encode(), "transactions", 0, i,
                     dt.datetime(2024, 12, 1, 0, 0, i % 60), 0))
    return spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int",
    )
