"""Benchmark items found in documents, against brute force and on hard rows. All texts are made up for the tests."""

import random

from postpulse.llm import decontamination

TEXT = "{} long, text string"


def leaks(spark, texts, items):
    found = decontamination.find_leaks(
        spark.createDataFrame([*enumerate(texts)], TEXT.format("doc_id")),
        spark.createDataFrame([*enumerate(items)], TEXT.format("item_id")),
    )
    return {(row["doc_id"], row["item_id"]): row["share"] for row in found.collect()}


def test_tables_of_numbers_are_no_leaks(spark):
    item = "scores " + " ".join(map(str, range(12)))
    sevens = " ".join(str(7 * i) for i in range(100_000))
    headline = "the " + " ".join(f"Word{chr(97 + i)}" for i in range(12))
    other = "the " + " ".join(f"Name{chr(97 + i)}" for i in range(12))
    found = leaks(spark, [sevens, f"so {item} end", other, "1 " * 20_000], [item, headline])
    assert set(found) == {(1, 0)}


def test_short_items_are_found(spark):
    item = "which of these four rivers reaches the sea before noon"
    changed = item.replace("reaches", "meets")
    texts = [f"ask {item} now", f"ask {changed} now", "rivers reaches the sea", "name seven red birds please", "name seven red"]
    assert set(leaks(spark, texts, [item, "name seven red birds", "name seven red"])) == {(0, 0), (1, 0), (3, 1)}


def brute_force(text, item, width):
    """The share of an item's words that a text without numbers or names has in place, or None without a leak."""
    text, item = text.split(), item.split()
    places, best = set(), 0
    for shift in range(-len(item), len(text)):
        same = [0 <= at + shift < len(text) and text[at + shift] == word for at, word in enumerate(item)]
        runs = [len(run) for run in "".join("x" if x else " " for x in same).split()]
        if max(runs, default=0) >= width:
            best = max(best, *runs)
            places |= {at for at in range(len(item)) if same[at] and any(same[max(0, at - 1) : at] + same[at + 1 : at + 2])}
    given = min(8, len(item) // 2) - 1
    share = (len(places) - given) / (len(item) - given)
    return share if best >= width and (share >= 0.6 or best >= 20) else None


def test_random_texts_match_brute_force(spark):
    rng = random.Random(21)
    words = lambda n: rng.choices("ant bee cat dog eel fox gnu hen".split(), k=n)
    items = [words(n) for n in (8, 11, 15, 16, 30, 60)]
    texts = []
    for _ in range(120):
        part = list(rng.choice(items))
        for at in rng.sample(range(len(part)), rng.randint(0, 4)):
            part[at] = rng.choice(["new", "old"])
        start = rng.randint(0, len(part) // 2)
        texts.append(" ".join(words(rng.randint(0, 20)) + part[start:] + words(rng.randint(0, 20))))
    items = [" ".join(item) for item in items]
    pairs = {(d, i): brute_force(text, item, 4) for d, text in enumerate(texts) for i, item in enumerate(items)}
    found = leaks(spark, texts, items)
    assert {pair: round(share, 9) for pair, share in found.items()} == {
        pair: round(share, 9) for pair, share in pairs.items() if share is not None
    }


def test_empty_tables_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g h"), (1, None)], TEXT.format("doc_id"))
    items = spark.createDataFrame([(1, "a b c d e f g h")], TEXT.format("item_id"))
    assert decontamination.without_leaks(docs, items).count() == 2
    assert decontamination.find_leaks(docs.limit(0), items).isEmpty()
    assert decontamination.find_leaks(docs, items.limit(0)).isEmpty()
