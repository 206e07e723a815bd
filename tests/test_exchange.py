import datetime as dt
import itertools
import json
import math
import random

import pytest

from ordermill.operators.dedup import pick_per_key
from ordermill.schemas import DDL
from ordermill.tables import Tables


def listing(i, updated, **kw):
    base = {"id": f"ex{i}", "name": f" Ex {i} ", "rank": str(i), "percentTotalVolume": "1.5",
            "volumeUsd": "100.25", "tradingPairs": "7", "socket": True,
            "exchangeUrl": f"https://ex{i}.test/", "updated": updated}
    base.update(kw)
    return base


# Made-up stored API responses: numbers as text and as JSON numbers, a null socket,
# a missing field, an error envelope, a truncated body and an empty data array.
BODIES = [
    (1, "2024-01-01T00", dt.datetime(2024, 1, 1, 0, 5), json.dumps({"data": [listing(1, 1704067200000),
                                                                             listing(2, 1704067300000, socket=None)]})),
    (2, "2024-01-01T01", dt.datetime(2024, 1, 1, 1, 5), json.dumps({"data": [listing(1, 1704070000000, rank=3,
                                                                                     volumeUsd=250.5)]})),
    (3, "2024-01-01T02", dt.datetime(2024, 1, 1, 2, 5), json.dumps({"data": [listing(1, 1704060000000)]})),
    (4, "2024-01-01T02", dt.datetime(2024, 1, 1, 2, 6), json.dumps({"error": "rate limited"})),
    (5, "2024-01-01T03", dt.datetime(2024, 1, 1, 3, 5), '{"data": [{"id": "ex9", "rank": "1"'),
    (6, "2024-01-01T03", dt.datetime(2024, 1, 1, 3, 6), json.dumps({"data": []})),
    (7, "2024-01-01T04", dt.datetime(2024, 1, 1, 4, 5), json.dumps({"data": [
        {k: v for k, v in listing(3, 1704070000000, percentTotalVolume=None, rank="x1").items() if k != "socket"}]})),
]


@pytest.fixture()
def payloads(spark):
    return Tables(spark, frames={"exchange_payload": spark.createDataFrame(BODIES, DDL["exchange_payload"])})


def test_pick_per_key_prefers_later_fetch_on_tie(spark):
    df = spark.createDataFrame([("a", 1.0, 1, 9), ("a", 1.0, 2, 3), ("a", 0.5, 3, 10)],
                               "id STRING, updated DOUBLE, fetched INT, payload INT")
    assert tuple(pick_per_key(df, ["id"], ["updated", "fetched", "payload"]).first()) == ("a", 1.0, 2, 3)


def many_payloads(seed: int) -> list[tuple]:
    """Made-up responses with late, repeated and incomplete listings; one exchange has most of them."""
    dice = random.Random(seed)
    rows = []
    for i in range(60):
        fetched = dt.datetime(2024, 1, 1) + dt.timedelta(hours=dice.randrange(240))
        data = [listing(dice.choice([1, 1, 1, 2, 3]), dice.choice([None, "NaN", *range(1, 60)]), name=dice.choice(["a", "A", None]),
                        socket=dice.choice([True, None]), rank="1", volumeUsd=dice.choice([None, "0", "1.5", "7", "Infinity"]))
                for _ in range(dice.randrange(4))]
        rows.append((i, "k", fetched, json.dumps({"data": data})))
    return rows


def usable(rows, *numbers):
    """Listings with finite ``numbers``, each with what orders it."""
    for payload_id, _, fetched, body in rows:
        for position, one in enumerate(json.loads(body)["data"]):
            if all(one[name] is not None and math.isfinite(float(one[name])) for name in numbers):
                yield (float(one["updated"]), fetched, payload_id, position), one
