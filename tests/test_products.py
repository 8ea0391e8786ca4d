"""Product periods on rows made up for the test."""

import datetime as dt
import random

from revlens.operators.products import FACTS, product_history
from revlens.schemas import REVIEW, REVIEW_COLUMNS


def test_periods_follow_each_other_and_differ(spark):
    random.seed(6)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [{"product_id": random.choice(["a", "a", "a", " a", None]), "crawled_at": random.choice([None, *map(day, range(12))]),
             "title": random.choice([None, "x", "é"]), "category": random.choice([None, None, "k"])} for _ in range(60)]
    df = spark.createDataFrame([tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows * 2], REVIEW).repartition(3)
    want = []
    for product in ("a", " a"):
        known, periods = dict.fromkeys(FACTS), []
        for at in sorted({r["crawled_at"] for r in rows if r["product_id"] == product and r["crawled_at"]}):
            now = [r for r in rows if r["product_id"] == product and r["crawled_at"] == at]
            known = {c: max((r[c] for r in now if r.get(c) is not None), default=known[c]) for c in FACTS}
            if not periods or periods[-1][1] != tuple(known.values()):
                periods.append((at, tuple(known.values())))
        ends = [at for at, _ in periods[1:]] + [None]
        want += [(product, at, end, *values) for (at, values), end in zip(periods, ends)]
    assert len(want) > 6 and sorted(map(tuple, product_history(df).collect()), key=str) == sorted(want, key=str)
    assert product_history(df.limit(0)).collect() == []
