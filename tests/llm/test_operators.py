"""Operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    preferences,
    quality_rules,
    sharding,
    surrogates,
    token_files,
    toxicity,
)

DOCUMENT = "doc_id long, text string, lang string, source string, size string"
ODD = [None, "", " \n\t", "one", "one", "word " * 4000]


def sentence(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = ODD + [sentence(rng) for _ in range(40)]
    for text in texts[10:20]:  # near copies and exact copies
        words = text.split()
        words[30] = "changed"
        texts += [" ".join(words), text.upper()]
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    sets = {r["doc_id"]: shingles(r["text"]) for r in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_shards_are_even_and_gapless(docs):
    placed = sharding.histogram_sort(sharding.with_sort_key(docs.where("doc_id <> 5")), shards=4).toPandas()
    by_shard = placed.groupby("shard")
    assert len(placed) == docs.count() - 1
    assert all(sorted(rows["slot"]) == list(range(len(rows))) for _, rows in by_shard)
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() <= 2 * placed["size"].max()
    assert sharding.histogram_sort(sharding.with_sort_key(docs.limit(0)), shards=4).isEmpty()


def test_one_heavy_group_is_divided(spark):
    same = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    placed = sharding.histogram_sort(sharding.with_sort_key(same), shards=4).groupBy("shard").count().collect()
    assert len(placed) == 4 and max(r[1] for r in placed) < 850


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([0, 3, 7, 40, 900])) for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(sized).toPandas()
    taken = (mixed["size"] * mixed["copies"]).groupby(mixed["source"].fillna("none")).sum()
    target = mixed.groupby(mixed["source"].fillna("none"))["target"].max()
    assert len(mixed) == 2000 and mixed["copies"].max() <= 3 and (taken - target).abs().max() < 8
    assert mixing.mix_sources(sized.limit(0)).isEmpty()


def test_targets_stop_at_three_times_the_source():
    wanted = mixing.targets({"a": 10, "b": 990, None: 1})
    assert wanted[None] == 3 and wanted["a"] == 30 and round(sum(wanted.values())) == 1001


def test_text_statistics(spark, docs):
    text = "a b c d e f a b c d e f\nx #1\nx #1\n"
    row = quality_rules.text_statistics(spark.createDataFrame([(text,)], "text string")).first()
    assert (row["n_words"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (16, 2, 1, 12)
    rules = quality_rules.learn_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == [] and quality_rules.apply_rules(docs, rules).count() == docs.count()


def test_decision_list_learns_a_threshold():
    rows = [((i % 20, i % 7), int(i % 20 >= 15)) for i in range(900)]
    rules = quality_rules.decision_list(rows)
    assert [quality_rules._matches(rules[0], (v, 3)) for v in (14, 15, 19)] == [False, True, True]


def test_leaks_with_other_numbers_are_found(spark, docs):
    question = "a train leaves at 12 km per hour and arrives after 12 hours how far did the train go"
    changed, mixed = question.replace("12", "45"), question.replace("12", "45", 1)
    texts = [(1, f"so {question} ."), (2, f"well {changed}"), (3, mixed), (4, "nothing of the kind here"), (5, None)]
    leaks = decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(9, question), (8, "too short"), (7, None)], "item_id long, text string"),
    )
    assert {(r["doc_id"], r["verbatim"]) for r in leaks.collect()} == {(1, True), (2, False)}


def test_leaks_with_changed_words_or_half_the_item_are_found(spark):
    rng = random.Random(5)
    short, long = sentence(rng, 16).split(), sentence(rng, 60).split()
    texts = [
        (1, sentence(rng) + " " + " ".join(short[:9] + ["changed"] + short[10:])),
        (2, " ".join(long[:30]) + " " + sentence(rng)),
        (3, " ".join(short[:8]) + " " + sentence(rng)),
        (4, " ".join(long[:10]) + " " + sentence(rng)),
    ]
    items = [(7, " ".join(short)), (8, " ".join(long))]
    leaks = decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(1, 7), (2, 8)}


def test_leaks_whose_new_numbers_coincide_are_found(spark):
    question = "a basket holds {} apples and {} pears how many pieces of fruit are there"
    leaks = decontamination.find_leaks(
        spark.createDataFrame([(1, question.format(4, 4))], "doc_id long, text string"),
        spark.createDataFrame([(9, question.format(3, 5))], "item_id long, text string"),
    )
    assert [(r["doc_id"], r["verbatim"]) for r in leaks.collect()] == [(1, False)]


def test_surrogates_are_consistent(spark, docs):
    text = "Ms Ada Byron (ada@mail.org, +1 (980) 555-6268) met Mr. Byron at 10.20.30.40; Ms Byron left."
    frame = spark.createDataFrame([(1, text), (2, "write to ada@mail.org"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(frame, "key").collect()}
    assert found[3] is None and not any(x in found[1] for x in ("Byron", "ada@", "6268", "10.20.30.40"))
    assert found[2].split()[-1] in found[1]
    assert surrogates.replace_personal_data(docs, "key").select(docs.columns).exceptAll(docs).isEmpty()


def test_more_names_than_short_surrogates(spark):
    names = spark.range(40_000).selectExpr("'latin surname m' as kind", "concat('name', id) as value")
    table = surrogates.surrogate_table(names, "key")
    assert (table.count(), table.select("surrogate").distinct().count()) == (40_000, 40_000)


def test_phone_and_card_numbers_are_replaced_whole(spark):
    # Numbers made up for the test.
    numbers = ["06 12 34 56 78", "+33 6 12 34 56 78", "+49 30 1234567", "4111 1111 1111 1111", "4111 1111 1111 1112"]
    kept = ["on 2023-05-12 10:30", "in 2019-2020", "about 48.856613"]
    frame = spark.createDataFrame([*enumerate(numbers + kept)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(frame, "key").collect()}
    shape = lambda text: "".join("0" if char.isdigit() else char for char in text)
    for i, number in enumerate(numbers):
        assert shape(found[i]) == shape(number) and found[i][-4:] != number[-4:]
    assert found[3][:-4] != found[4][:-4]
    assert [found[len(numbers) + i] for i in range(len(kept))] == kept


def test_preferences_share_their_prompt(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "more"), (None, None, None, None)]
    schema = "conv_id long, turn long, role string, text string"
    worse = [(c, t, r, "no" if x == "yes" else x) for c, t, r, x in turns]
    rows = preferences.preference_segments(
        spark.createDataFrame(turns, schema), spark.createDataFrame(worse, schema)
    ).where("conv_id = 1")
    assert sorted((r["part"], r["turn"], r["trained"]) for r in rows.collect()) == [
        ("chosen", 1, True), ("chosen", 2, False), ("prompt", 0, False), ("rejected", 1, True), ("rejected", 2, False),
    ]


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, f"{scratch}/tokens", vocabulary)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    found = {r["doc_id"]: r for r in token_files.token_checksums(spark, f"{scratch}/tokens").collect()}
    for row in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        got = found[row["doc_id"]]
        assert (got["start"], got["n_tokens"]) == (start, len(ids))
        assert got["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    alphabets = {"xx": "abcde", "yy": "defgh"}
    rows = [
        (i, " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(20)), lang)
        for i in range(200) for lang in [("xx", "yy")[i % 2]]
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(frame.where("doc_id < 150"))
    unseen = language.identify(frame.where("doc_id >= 150"), model)
    assert unseen.where("lang_pred = lang").count() >= 48
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify(odd, model).collect()} == {"und"}


def test_insults_that_begin_alike_are_all_learned():
    # Counts of made-up words in toxic and clean texts.
    rows = [("zor", 60, 0), ("zorgat", 40, 0), ("murk*", 30, 0), ("murkel", 20, 0)]
    assert set(toxicity.choose_insults(rows, 100, 900, 50)) == {"zor", "zorgat", "murk*"}


def test_whole_clauses_are_read():
    # Made-up clauses whose target and negation stand far from the threat.
    far = "word " * 100
    found = lambda text: [toxicity.PATTERNS[i] for i, n in enumerate(toxicity.Grammar().clauses(text)) if n]
    assert found(f"You. Never {far} kill {far} them! Not") == [("threat", True, True, False)]
    assert found(f"you. kill {far}; them") == []


def test_toxicity_learns_insults(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 30) + (" you zorgat" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(frame.drop("toxic"), frame.where("doc_id < 300").drop("text"))
    scored = toxicity.score_toxicity(frame.where("doc_id >= 300"), grammar)
    assert scored.where("predicted <> toxic").isEmpty()
    assert toxicity.learn_grammar(frame, frame.limit(0)).insults == {}


def test_families_of_near_copies_match_all_pairs(spark):
    rng = random.Random(12)
    texts = []
    for size in (60, 9, 2):  # made-up families whose members differ in up to eight words
        seed = sentence(rng, 120).split()
        for _ in range(size):
            words = list(seed)
            for at in rng.sample(range(120), rng.randint(1, 8)):
                words[at] = f"edit{rng.random()}"
            texts.append(" ".join(words[: rng.randint(100, 120)]))
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (None, texts[0]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sets = [shingles(text) for text in texts]
    component = list(range(len(sets)))
    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            if 5 * len(first & second) >= 4 * len(first | second):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    expected = [(i, len(sets[i]), component[i]) for i, _ in rows[:-2]] + [(None, len(sets[0]), None), (None, 0, None)]
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    kept = [row["doc_id"] for row in near_duplicates.one_of_each_group(docs).collect()]
    assert sorted(kept, key=repr) == sorted([*{c for c in component}, None, None], key=repr)


def test_a_missing_role_is_no_missing_text(spark):
    made_up = lambda role, text: spark.createDataFrame([(1, 0, role, text)], "conv_id long, turn int, role string, text string")
    parts = lambda *sides: {row["part"] for row in preferences.preference_segments(*sides).collect()}
    assert parts(made_up(None, "a"), made_up("a", None)) == {"chosen", "rejected"}
    assert parts(made_up(None, "a"), made_up(None, "a")) == {"prompt"}
