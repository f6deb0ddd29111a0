import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginsight.operators.order_stats import floor_medians


def _percentile_floor(df, value, by):
    key = F.col(by) if by else F.lit(0)
    rows = df.groupBy(key.alias("g")).agg(F.percentile(value, 0.5).alias("m")).collect()
    return {r["g"]: math.floor(r["m"]) for r in rows if r["m"] is not None}


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_floor_medians_equal_exact_percentile(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for g, n in enumerate([1, 2, 7, 40, 301]):
        vals = rng.integers(-10**12, 10**12, n) if g % 2 else rng.integers(0, 5, n)
        rows += [(g, int(x)) for x in vals]
    rows += [(1, None), (9, None)]  # a NULL value and a group of only NULLs
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "g int, v bigint")
    assert floor_medians(df, "v", "g") == _percentile_floor(df, "v", "g")
    assert floor_medians(df, "v") == _percentile_floor(df, "v", None)


def test_floor_medians_on_topic_offsets(spark, data_dir):
    msgs = spark.read.parquet(f"{data_dir}/odd/login_messages.parquet")
    assert floor_medians(msgs, "offset", "partition") == _percentile_floor(msgs, "offset", "partition")
