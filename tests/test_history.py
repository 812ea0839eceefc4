"""Alerts, bursts, word sets, decaying weights, recovery and compaction against plain versions of themselves."""

import itertools
import json
import random
from datetime import datetime, timedelta, timezone
from math import log

import pytest
from postpulse.operators import alerts, bursts
from postpulse.schemas import POSTS
from postpulse.sources import compaction

DAY = datetime(2026, 3, 8, tzinfo=timezone.utc)


def posts_of(spark, rows):
    """Posts with only a title and a time."""
    made = [(str(i), None, None, title, None, None, None, time, None, None, None) for i, (title, time) in enumerate(rows)]
    return spark.createDataFrame(made, POSTS)


def test_alerts_follow_the_runs_one_by_one(spark):
    rng = random.Random(1)
    marks = [None, 0.0, 1.5, 3.0, 9.0]
    runs = [(order, 100 - order, DAY + timedelta(hours=order)) for order in range(12)]
    trends = [
        (title, order, rng.choice(marks), rng.choice(marks))
        for title in [None, *"abcdefghijkl"] for order in range(12) if rng.random() < 0.8
    ]
    expected = []
    for title in {row[0] for row in trends}:
        found, alert = {order: (v, s) for t, order, v, s in trends if t == title}, None
        for order, run_id, as_of in runs:
            velocity, score = found.get(order, (None, None))
            reached = [(velocity or 0) >= 1.5, (score or 0) >= 3]
            if alert is None and all(reached):
                alert = [title, run_id, as_of, None, "active", 0, None]
                expected.append(alert)
            elif alert is not None and not any(reached):
                alert[3:5] = as_of, "closed"
                alert = None
            if alert is not None:
                alert[5] += 1
                alert[6] = max(x for x in (alert[6], score) if x is not None) if (alert[6], score) != (None, None) else None
    found = alerts.trend_alerts(
        spark.createDataFrame(trends, "title string, run_order long, velocity double, trend_score double"),
        spark.createDataFrame(runs, "run_order long, run_id long, as_of timestamp"),
    )
    aware = lambda time: time and time.astimezone(timezone.utc)
    rows = [(*r[:2], aware(r[2]), aware(r[3]), *r[4:]) for r in map(tuple, found.collect())]
    assert sorted(rows, key=repr) == sorted(map(tuple, expected), key=repr)


def test_bursts_are_the_cheapest_states():
    rng = random.Random(2)
    for _ in range(300):
        hours = rng.randint(2, 11)
        counts = [rng.choice([0, 0, 0, 1, 2, rng.randint(3, 30)]) for _ in range(hours)]
        if not sum(counts):
            continue
        mean = sum(counts) / hours

        def cost(states):
            starts = sum(now and not before for before, now in zip((0, *states), states))
            rates = [mean * (1 + state) for state in states]
            return log(hours) * starts + sum(rate - r * log(rate) for rate, r in zip(rates, counts))

        best = min(itertools.product((0, 1), repeat=hours), key=lambda states: (cost(states), sum(states)))
        with_posts = [(hour, r) for hour, r in enumerate(counts) if r]
        found = bursts.best_bursts([h for h, _ in with_posts], [r for _, r in with_posts], mean, log(hours))
        states = [int(any(first <= hour <= last for first, last, _, _ in found)) for hour in range(hours)]
        assert states == list(best), counts
        assert sum(weight for *_, weight in found) == pytest.approx(
            cost([0] * hours) - cost(best) + log(hours) * len(found), abs=1e-9
        )


def test_bursts_of_titles(spark):
    rows = [("busy", DAY + timedelta(minutes=i)) for i in range(50)] + [("busy", DAY + timedelta(hours=99)), (None, DAY), ("busy", None)]
    rows += [("calm", DAY + timedelta(hours=i)) for i in range(0, 100, 5)]
    found = bursts.title_bursts(posts_of(spark, rows)).collect()
    assert [(r["title"], r["posts"], r["burst_end"] - r["burst_start"]) for r in found] == [("busy", 50, timedelta(hours=1))]
    assert found[0]["weight"] == pytest.approx(50 * log(2) - 51 / 100)
    assert bursts.title_bursts(posts_of(spark, [])).count() == 0
