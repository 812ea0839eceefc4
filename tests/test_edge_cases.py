"""Golden edge cases for trends, keywords, velocity, timeline and top-k, on rows built here."""

from datetime import datetime, timedelta

import pytest

from postpulse import schemas
from postpulse.operators import reports
from postpulse.operators.window import trailing_window

AS_OF = "2024-01-31T00:00:00Z"
DAY = datetime(2024, 1, 30)

# Made-up posts for the test: title, posts, first post time, spacing, score of each post.
GROUPS = [
    ("Solar panel record", 5, DAY.replace(hour=21), timedelta(minutes=30), 440),
    ("Rail strike ends", 5, DAY.replace(hour=22), timedelta(0), 190),
    ("Port  reopens, with delays", 5, DAY.replace(hour=22, microsecond=100000), timedelta(milliseconds=100), 40),
    ("Quiet day", 5, DAY.replace(hour=22, microsecond=900000), timedelta(milliseconds=50), 39),
    ("Score missing", 5, DAY.replace(hour=23), timedelta(0), None),
    ("solar panel record", 4, DAY.replace(hour=23), timedelta(0), 9000),
    ("Late edge", 5, DAY.replace(hour=20, minute=59, second=59, microsecond=999000), timedelta(minutes=1), 100),
]


@pytest.fixture(scope="module")
def posts(spark):
    rows = []
    for g, (title, n, first, step, score) in enumerate(GROUPS):
        for i in range(n):
            ts = first + step * i
            rows.append(
                (f"{g:02d}{i:02d}", "site", "c", title, None, f"u/{g}/{i}", "user_1", ts, (score, 0.5, 6), "news", ts)
            )
    return spark.createDataFrame(rows, schemas.POSTS)


def test_window_is_inclusive(posts):
    assert trailing_window(posts, AS_OF, 3).count() == 33


def test_timeline_hours(posts):
    rows = [tuple(r) for r in reports.timeline(posts, AS_OF, 24).collect()]
    assert rows == [
        ("2024-01-30 20:00", 1, 100),
        ("2024-01-30 21:00", 6, 1280),
        ("2024-01-30 22:00", 17, 2225),
        ("2024-01-30 23:00", 10, 36440),
    ]


def test_sources_with_only_null_scores_sum_to_zero(spark):
    rows = [("a", None), ("a", None), (None, 5), ("b", 3)]
    df = spark.createDataFrame(
        [(f"p{i}", s, None, None, None, None, None, None, (score, None, None), None, None) for i, (s, score) in enumerate(rows)],
        schemas.POSTS,
    )
    got = {r["source"]: (r["count"], r["total_engagement"]) for r in reports.source_distribution(df).collect()}
    assert got == {"a": (2, 0), None: (1, 5), "b": (1, 3)}


def test_top_trends_limit_zero_and_nan_last(spark):
    rows = [
        {"topic": t, "mentions": 5, "status": "viral", "detected_at": DAY, "trend_score": s}
        for t, s in [("a", float("nan")), ("b", float("inf")), ("c", None), ("d", 3.0), ("e", 3.0)]
    ]
    store = spark.createDataFrame(rows, schemas.TREND_STORE)
    assert [r["topic"] for r in reports.top_trends(store, 0).collect()] == ["b", "d", "e", "a", "c"]
    assert [r["topic"] for r in reports.top_trends(store, 2).collect()] == ["b", "d"]
    with pytest.raises(ValueError):
        reports.top_trends(store, -1)


def test_run_keywords_picks_one_chain(spark):
    base = datetime(2026, 3, 3, 4, 20, 1)
    times = [base + timedelta(milliseconds=300 * i) for i in range(6)]  # one run, 1.5 s long
    later = [base + timedelta(hours=6, microseconds=400 * i) for i in range(3)]
    rows = [(f"w{i}", 10 - i, None, t) for i, t in enumerate(times)] + [(f"x{i}", 5, 1, t) for i, t in enumerate(later)]
    log = spark.createDataFrame(rows, schemas.KEYWORD_LOG)
    assert reports.run_keywords(log).count() == 3
    assert reports.run_keywords(log, run_at=times[2]).count() == 6
    assert reports.run_keywords(log, run_at=base + timedelta(hours=1)).count() == 0
