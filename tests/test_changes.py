"""Prices, names and revenue from the price list and the log of invoice changes."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from encore.operators.asof import as_of
from encore.operators.similarity import similar_texts
from encore.plans import matching, prices
from tests.conftest import assert_matches_sql, data_dir

DAY = dt.datetime(2024, 1, 1)


def test_prices_at_sale(spark, duck):
    assert_matches_sql(prices.run_price_at_sale(spark, data_dir()), duck, prices.PRICE_AT_SALE_SQL)


def test_as_of_over_months(spark):
    """Made-up timelines with gaps of months, equal times, NULL values and keys without changes."""
    rng = random.Random(3)
    day = lambda: DAY + dt.timedelta(days=rng.randrange(400))
    changes = [(rng.choice([1, 2]), day(), n, rng.choice([None, float(n)])) for n in range(60)]
    changes += changes[:5] + [(1, changes[0][1], 99, 7.0), (None, DAY, 100, 1.0), (2, None, 101, 1.0)]
    events = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None] + [day()] * 9)) for i in range(300)]
    got = as_of(
        spark.createDataFrame(events, "id long, key long, at timestamp_ntz"),
        spark.createDataFrame(changes, "key long, since timestamp_ntz, number long, price double"),
        "key", "at", "since", "number", "price",
    )
    want = []
    for i, key, at in events:
        before = [(s, n, p) for k, s, n, p in changes if None not in (k, s, key, at) and k == key and s <= at]
        want.append((i, key, at, max(before, key=lambda c: c[:2])[2] if before else None))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_customer_matches(spark, duck):
    assert_matches_sql(matching.run_customer_name_matches(spark, data_dir()), duck, matching.CUSTOMER_NAME_MATCHES_SQL)


def test_similar_texts_equal_all_pairs(spark):
    """Made-up texts of few letters, so that many pairs are near the threshold."""
    rng = random.Random(4)
    texts = lambda: ["".join(rng.choice("abé") for _ in range(rng.randrange(2, 12))) for _ in range(120)] + ["", "abab" * 20]
    left, right = texts(), texts()
    frame = lambda side: spark.createDataFrame([(t,) for t in side + side[:9]], "text string")
    pieces = lambda t: {t[i : i + 3] for i in range(len(t) - 2)}
    for least in (0.5, 0.6, 1.0):
        want = []
        for a in set(left):
            for b in set(right):
                both, either = len(pieces(a) & pieces(b)), len(pieces(a) | pieces(b))
                if either and both / either >= least:
                    want.append((a, b, both / either))
        assert len(want) > 10
        assert sorted(map(tuple, similar_texts(frame(left), frame(right), "text", least).collect())) == sorted(want)


def test_similar_texts_meet_without_their_pieces(spark):
    """Texts that share a common piece are sorted out by bitmaps; only the rest bring their pieces."""
    side = lambda: spark.createDataFrame([("made-up name, 1 street",)], "text string")
    plan = similar_texts(side(), side(), "text", 0.6)._jdf.queryExecution().optimizedPlan().toString()
    meeting = [line for line in plan.splitlines() if "Join" in line and "piece#" in line]
    assert len(meeting) == 1 and "bit_count" in meeting[0] and "array_intersect" not in meeting[0]


def test_as_of_compares_events_with_few_of_many_changes(spark):
    changes = [(1, t, t, float(t)) for t in range(0, 1000, 2)] + [(2, 5, 1, None), (2, 5, 0, 9.0)]
    events = [(i, 1, i - 3) for i in range(1010)] + [(2000, 2, 4), (2001, 2, 5), (2002, 3, 5), (2003, None, 5), (2004, 1, None), (2004, 1, None)]
    to_time = lambda df, c: df.withColumn(c, F.timestamp_seconds(c))
    found = as_of(
        to_time(spark.createDataFrame(events, "EventId long, Id long, At long"), "At"),
        to_time(spark.createDataFrame(changes, "Id long, Since long, Number long, Price double"), "Since"),
        "Id", "At", "Since", "Number", "Price",
    )
    got = sorted((r.EventId, r.Price_asof) for r in found.collect())
    want = [(i, None if i < 3 else float(min(i - 3, 998) // 2 * 2)) for i in range(1010)]
    assert got == want + [(i, None) for i in (2000, 2001, 2002, 2003, 2004, 2004)]
    # The events are read, and so moved, once.
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Scan ExistingRDD[EventId") == 1
