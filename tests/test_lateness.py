import datetime as dt
import random

from loginsight.operators.lateness import late_login_losses

DAY = dt.datetime(2024, 12, 1)


def expected(rows, delays):
    """The rule applied message by message."""
    out = {}
    seen = guarded = None
    for tenant, event, arrived, _, _ in sorted((r for r in rows if r[1]), key=lambda r: r[2:]):
        closes = event - (event - dt.datetime(1970, 1, 1)) % dt.timedelta(minutes=15) + dt.timedelta(minutes=15)
        for d in delays:
            n = out.setdefault((d, tenant), [0, 0, 0])
            late = lambda top: top is not None and closes <= top - dt.timedelta(seconds=d)
            n[0], n[1], n[2] = n[0] + 1, n[1] + late(seen), n[2] + late(guarded)
        seen = max(seen or event, event)
        if event <= arrived:
            guarded = max(guarded or event, event)
    return {k: tuple(v) for k, v in out.items()}


def test_losses_equal_the_message_by_message_rule(spark):
    rng = random.Random(4)
    rows = []
    for offset in range(600):
        arrived = DAY + dt.timedelta(seconds=rng.randrange(0, 3 * 86_400, 600))
        late = rng.choice([0, 1, 5, 4_000, 90_000, -40_000 if offset % 50 == 0 else 2])
        event = None if offset % 40 == 0 else arrived - dt.timedelta(seconds=late)
        rows.append((rng.choice(["a", "b", None]), event, arrived, offset % 3, offset))
    tx = spark.createDataFrame(rows, "tenant string, event_time timestamp, timestamp timestamp, partition int, offset bigint")
    got = {(r.delay_seconds, r.tenant): (r.logins, r.lost, r.lost_guarded) for r in late_login_losses(tx, (10, 3_600)).collect()}
    want = expected(rows, (10, 3_600))
    assert got == want
    assert any(lost > guarded > 0 for _, lost, guarded in want.values())
