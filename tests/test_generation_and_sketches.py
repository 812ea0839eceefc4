"""Sample generation and bounded-error frequent items."""
from postpulse.operators.sketches import frequent_items
from postpulse.sources.tables import read_table


def _check_bounds(found, exact, phi, eps):
    n = sum(exact.values())
    for item, f in exact.items():
        if f >= phi * n:
            assert item in found, item
    for item, est in found.items():
        f = exact[item]
        assert f >= (phi - eps) * n
        assert f - eps * n <= est <= f


def test_frequent_titles_within_bounds_with_tight_counters(spark, odd):
    posts = read_table(spark, odd, "posts").repartition(6)
    found = {r["item"]: r["count"] for r in frequent_items(posts.select("title"), "title", 0.02, 0.01).collect()}
    exact = {r["title"]: r["count"] for r in posts.where("title is not null").groupBy("title").count().collect()}
    _check_bounds(found, exact, 0.02, 0.01)
