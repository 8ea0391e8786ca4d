"""The cleaned review table, overall summaries and kept statistics documents."""

import datetime as dt
import os
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from revlens.operators.current import review_current
from revlens.operators.overview import job_overall_summary
from revlens.plans import stats as stats_plan
from revlens.schemas import REVIEW, REVIEW_COLUMNS
from revlens.sources.tables import Tables
from tests.conftest import table_dirs

UTC = dt.timezone.utc


def _reviews(spark, rows):
    """Reviews made up for the test, columns that are not given null."""
    return spark.createDataFrame([tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows], REVIEW)


def _key(value):
    return (value is not None, value if value is not None else 0)


def test_newest_whole_row_stays_in_any_order(spark):
    random.seed(2)
    some = {"job_id": ["j", " j ", "k", None, "\tj"], "review_id": ["1", "2", "", None], "rating": [None, 1.0, 2.0],
            "crawled_at": [None, dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC)],
            "load_date": [None, "20240101", "20240102"], "has_content": [None, False, True], "title": [None, "", "Z", "a", "é", "漢", "😀"]}
    rows = [{c: random.choice(values) for c, values in some.items()} for _ in range(400)]
    want, best = Counter(), {}
    for row in rows:
        job_id = row["job_id"] and row["job_id"].strip(" ")
        whole = tuple(job_id if c == "job_id" else row.get(c) for c in REVIEW_COLUMNS)
        if job_id is None or row["review_id"] is None:
            want[whole] += 1
            continue
        order = (_key(row["crawled_at"]), _key(row["load_date"]), *map(_key, whole))
        if (job_id, row["review_id"]) not in best or order > best[job_id, row["review_id"]][0]:
            best[job_id, row["review_id"]] = order, whole
    want.update(whole for _, whole in best.values())

    def found(df):
        return Counter(tuple(r[c].astimezone(UTC) if c == "crawled_at" and r[c] else r[c] for c in REVIEW_COLUMNS) for r in df.collect())

    cleaned = review_current(_reviews(spark, rows).repartition(5))
    assert found(cleaned) == want == found(review_current(cleaned)) == found(review_current(_reviews(spark, rows[::-1])))


def test_main_themes_surface(spark):
    random.seed(4)
    filler = [f"word{i}" for i in range(3000)]

    def review(i, job, said, **more):
        text = random.choices(filler, k=20)
        text[random.randrange(20):0] = said.split()
        return {"job_id": job, "review_id": str(i), "review_text": " ".join(text), **more}

    rows = [review(i, "busy", random.choice(["ships very fast.", "Broken on arrival!", "nice"]), sentiment="부정") for i in range(600)]
    rows += rows[:300]  # reloaded rows count once
    rows += [review(i, "small", "smells like tea" if i % 2 else "too small", rating=4.0) for i in range(40)]
    rows += [{"job_id": "silent", "review_id": "1", "clean_text": " "}, {"job_id": None, "review_id": "2", "review_text": "no job"}]
    found = {r.job_id: r for r in job_overall_summary(_reviews(spark, rows)).collect()}
    assert set(found) == {"busy", "small", "silent"} and found["busy"].reviews == 600
    assert {t.text for t in found["busy"].themes[:3]} == {"ships very fast", "broken on arrival", "nice"}
    assert sum(t.reviews for t in found["busy"].themes[:3]) == 600 == sum(t.negative for t in found["busy"].themes[:3])
    assert {t.text for t in found["small"].themes[:2]} == {"smells like tea", "too small"}
    assert found["small"].avg_rating == 4.0 and "smells like tea (20)" in found["small"].summary
    assert found["silent"].themes == [] and found["silent"].summary == "1 reviews"
    assert job_overall_summary(_reviews(spark, [])).collect() == []


def test_long_reviews_are_summarised_in_time(spark):
    # Made up for the test: as many different expressions as words, all of them shared by both reviews.
    random.seed(6)
    text = " ".join(random.choices([f"w{i}" for i in range(200)], k=40_000))
    rows = [{"job_id": "long", "review_id": str(i), "review_text": text} for i in range(2)]
    began = time.monotonic()
    (found,) = job_overall_summary(_reviews(spark, rows)).collect()
    assert len(found.themes) == 5 and all(len(t.text.split()) == 3 and t.reviews == 2 for t in found.themes)
    assert time.monotonic() - began < 60


def test_history_keeps_every_refresh_once(spark, data_dir, tmp_path):
    root = table_dirs(data_dir)[-1]
    t = Tables(spark, root)
    first, jobs = t.job_stats_docs.count(), t.reviews.select(F.trim("job_id")).where("job_id is not null").distinct().count()
    path, later = os.path.join(tmp_path, "history"), F.timestamp_seconds(F.lit(1714521600))

    def keep(as_of=None):
        rows = stats_plan.job_stats_history(spark, root, as_of, path).collect()
        return {(r.job_id, r.query_timestamp): r for r in rows}, len(rows)

    once, n_once = keep()
    again, n_again = keep()
    assert n_once == n_again == first + jobs and once == again
    both, n_both = keep(later)
    assert n_both == n_once + jobs
    for job_id, time in both:
        older = [other for job, other in both if job == job_id and other < time]
        assert both[job_id, time].previous_timestamp == max(older, default=None)
    assert both[next(job for job, time in both if time == "2024-05-01T00:00:00"), "2024-05-01T00:00:00"].previous_timestamp == "2024-04-01T00:00:00"
    stored = {(r.job_id, r.query_timestamp): r.monthly_stats for r in t.job_stats_docs.collect()}
    assert all(both[k].monthly_stats == months for k, months in stored.items())
