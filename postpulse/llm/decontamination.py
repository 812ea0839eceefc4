"""Benchmark decontamination by templates, which also catches questions with changed numbers or names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import window_hashes, with_computed, words
from postpulse.session import broadcast_if_small

# Texts are aligned by runs of so many words in common; the shortest items need shorter ones.
WINDOW, LEAST_WINDOW = 8, 4
# Items of up to so many words in all are broadcast.
BROADCAST_WORDS = 5_000_000
# A document leaks an item if it holds this share of its words in aligned passages,
MIN_SHARE = 0.6
# or so many of its words in one verbatim run.
MIN_RUN = 20

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
NUMERIC = r"^[+-]?[0-9][0-9.,:/]*%?$"
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$&|_~`^=/\\\u2018\u2019\u201c\u201d\u00ab\u00bb\u2026\u00bf\u00a1"
# Units of length, mass, volume, time and money that follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "dollar dollars cent cents euro euros percent"
).split()


def with_template(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``plain`` (lower-cased words without outer punctuation) and ``template`` (with typed placeholders).

    Numbers become ``<number>``, a unit right after one ``<unit>``, and a
    capitalised word inside a sentence ``<name>``. Within longer rows of such words,
    as in tables and headlines, only the first and last two do: a row's length alone tells nothing.
    Words of punctuation only are left out of both arrays. Columns of these names are replaced.
    """
    pairs = F.filter(
        F.transform(
            words(F.col(text)),
            lambda word: F.struct(
                word.alias("word"), F.btrim(F.lower(word), F.lit(PUNCTUATION)).alias("plain")
            ),
        ),
        lambda pair: pair["plain"] != "",
    )

    def placeholder(pair: Column, at: Column) -> Column:
        word, plain, before = pair["word"], pair["plain"], F.get("template__pairs", at - 1)
        return (
            # Digits and signs sort before ':', so most words are spared the pattern.
            F.when((plain < ":") & plain.rlike(NUMERIC), F.lit(NUMBER))
            .when(plain.isin(UNITS) & F.coalesce(before["plain"].rlike(NUMERIC), F.lit(False)), F.lit(UNIT))
            .when(
                ~F.contains(word, plain)
                & word.rlike(r"^\P{L}*\p{Lu}\p{Ll}")
                & F.coalesce(~before["word"].rlike(r"[.!?:]\P{L}*$"), F.lit(False)),
                F.lit(NAME),
            )
            .otherwise(plain)
        )

    def within_row(word: Column, at: Column) -> Column:
        inside = _is_slot(word)
        for step in (-1, 1, -2, 2):
            inside &= F.coalesce(_is_slot(F.get("template", at + step)), F.lit(False))
        return F.when(inside, F.get("plain", at)).otherwise(word)

    typed = with_computed(
        with_computed(df, {"template__pairs": pairs}),
        {
            "plain": F.col("template__pairs.plain"),
            "template": F.transform("template__pairs", placeholder),
        },
    ).drop("template__pairs")
    return with_computed(typed, {"template": F.transform("template", within_row)})


def _is_slot(word: Column) -> Column:
    """Whether a template's word is a placeholder; no other begins with a bracket."""
    return word.startswith("<")


def _item_window(n_words: Column) -> Column:
    """The run of words that an item must share: the longest that one changed word can't break, at most ``WINDOW``.

    Items too short for that must be there whole.
    """
    half = F.floor(n_words / 2)
    return F.when(n_words < 2 * LEAST_WINDOW, n_words).otherwise(F.least(half, F.lit(WINDOW))).cast("int")


def _aligned_words() -> Column:
    """The item's words that the document has at the same place of the alignment, beside another such word.

    Each has its place ``at`` in the item, its values in ``item`` and ``document``, and whether it is a ``slot``.
    """
    equal = lambda at: F.get("item_template", at) == F.get("template", at + F.col("shift"))
    places = F.filter(
        F.sequence(F.lit(0), F.size("item_template") - 1),
        lambda at: equal(at) & (equal(at - 1) | equal(at + 1)),
    )
    return F.transform(
        places,
        lambda at: F.struct(
            at.alias("at"),
            F.get("item_plain", at).alias("item"),
            F.get("plain", at + F.col("shift")).alias("document"),
            _is_slot(F.get("item_template", at)).alias("slot"),
        ),
    )


def _consistent(aligned: Column) -> Column:
    """Whether equal slot values of the item always stand for equal values in the document.

    Unequal values may become equal, as new small numbers often coincide.
    """
    slots = F.array_distinct(
        F.transform(
            F.filter(aligned, lambda word: word["slot"]),
            lambda word: F.struct(word["item"].alias("item"), word["document"].alias("document")),
        )
    )
    return F.size(slots) == F.size(F.array_distinct(slots["item"]))


def _longest_run(aligned: Column) -> Column:
    """The length of the longest run of words that are the same in item and document."""
    run = lambda last, now, best: F.struct(last.alias("last"), now.alias("now"), best.alias("best"))

    def follow(state: Column, word: Column) -> Column:
        now = F.when(word["at"] == state["last"] + 1, state["now"] + 1).otherwise(F.lit(1))
        return run(word["at"], now, F.greatest(state["best"], now))

    same = F.filter(aligned, lambda word: word["item"] == word["document"])
    return F.aggregate(same, run(F.lit(-2), F.lit(0), F.lit(0)), follow, lambda state: state["best"])


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Every item's words, template and ``item_window``, without the items too short to tell."""
    n_words = F.size("item_template")
    return (
        with_template(benchmark.select("item_id", "text"))
        .select("item_id", F.col("plain").alias("item_plain"), F.col("template").alias("item_template"))
        .withColumns({"n_words": n_words, "item_window": _item_window(n_words)})
        .where(F.col("n_words") >= LEAST_WINDOW)
        .checkpoint()
    )


def _passages(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Where documents and items have ``width`` words of their templates in common: ``doc_id``, ``item_id``, ``shift``.

    ``shift`` is the place in the document of the item's first word. At least half the common words are no
    placeholders. ``whole`` marks items found word for word that have no placeholders.
    """
    windows = items.select(
        "item_id", "item_template", F.posexplode(window_hashes("item_template", width)).alias("item_at", "window")
    )
    literal = F.filter(F.slice("item_template", F.col("item_at") + 1, F.lit(width)), lambda word: ~_is_slot(word))
    telling = windows.where(2 * F.size(literal) >= width).select("item_id", "item_at", "window").checkpoint()
    facts = items.select(
        "item_id", "n_words", (~F.exists("item_template", _is_slot)).alias("literal")
    ).checkpoint()
    return (
        with_template(docs.select("doc_id", "text"))
        .select("doc_id", F.posexplode(window_hashes("template", width)).alias("at", "window"))
        .join(broadcast_if_small(telling), "window")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.countDistinct("item_at").alias("windows_found"))
        .join(broadcast_if_small(facts), "item_id")
        .withColumn("whole", F.col("literal") & (F.col("windows_found") == F.col("n_words") - (width - 1)))
        .select("doc_id", "item_id", "shift", "n_words", "whole")
        .checkpoint()
    )


def _side_by_side(docs: DataFrame, passages: DataFrame, items: DataFrame) -> DataFrame:
    """Each passage's words next to the item's.

    Of the document, only the part beside the item goes along, so that long documents with many passages stay small.
    """
    places = passages.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "n_words")).alias("places"))
    few = passages.limit(1_000_001).count() <= 1_000_000
    texts = docs.select("doc_id", "text").join(F.broadcast(places) if few else places, "doc_id")
    beside = lambda name: F.slice(
        name, F.greatest("place.shift", F.lit(0)) + 1, F.col("place.n_words") + F.least("place.shift", F.lit(0))
    ).alias(name)
    sliced = (
        with_template(texts)
        .select("doc_id", "plain", "template", F.explode("places").alias("place"))
        .select(
            "doc_id", "place.item_id", F.least("place.shift", F.lit(0)).alias("shift"), beside("plain"), beside("template")
        )
    )
    item_words = items.agg(F.sum("n_words")).first()[0] or 0
    return sliced.join(F.broadcast(items) if item_words <= BROADCAST_WORDS else items, "item_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items whose text the document holds, perhaps with other values.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's words found in place, leaving
    out those that any pair compared has) and ``verbatim`` (no slot differs).
    A run of template words in common aligns the two texts, eight or, for items under 16 words, half
    the item; then their words are compared. A pair needs ``MIN_SHARE``, from passages whose slots agree, or
    ``MIN_RUN`` words in one verbatim run. Items of four to seven words must be there whole; shorter
    ones are too common to tell and match nothing, like null texts. Repeated rows of a document give one
    pair, and rows without an id give none.
    """
    items = _benchmark_items(benchmark)
    width = items.agg(F.min("item_window")).first()[0] or WINDOW
    passages = _passages(docs, items, width)
    # A whole copy without slots needs no look at its words.
    whole = passages.where("whole").select("doc_id", "item_id").distinct()
    to_compare = passages.where("not whole").join(whole, ["doc_id", "item_id"], "left_anti").checkpoint()
    compared = with_computed(_side_by_side(docs, to_compare, items), {"aligned": _aligned_words()}).select(
        "doc_id",
        "item_id",
        "n_words",
        (F.col("item_window") - 1).alias("given"),
        F.col("aligned.at").alias("places"),
        _consistent(F.col("aligned")).alias("consistent"),
        _longest_run(F.col("aligned")).alias("run"),
        F.forall("aligned", lambda word: word["item"] == word["document"]).alias("same"),
    )
    held = F.size(F.array_distinct(F.flatten(F.collect_set("places"))))
    leaks = (
        compared.where((F.col("run") >= MIN_RUN) | F.col("consistent"))
        .groupBy("doc_id", "item_id", "n_words", "given")
        .agg(held.alias("held"), F.min("same").alias("verbatim"), F.max("run").alias("run"))
        .withColumn("share", (F.col("held") - F.col("given")) / (F.col("n_words") - F.col("given")))
        .where((F.col("share") >= MIN_SHARE) | (F.col("run") >= MIN_RUN))
        .select("doc_id", "item_id", "share", "verbatim")
    )
    return leaks.unionByName(whole.withColumns({"share": F.lit(1.0), "verbatim": F.lit(True)}))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id all stay."""
    leaking = find_leaks(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaking), "doc_id", "left_anti")
