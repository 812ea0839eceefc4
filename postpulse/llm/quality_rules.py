"""Quality rules: an ordered list of threshold conjunctions learned from labelled text statistics."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import bounded_sample, window_hashes, with_computed, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = r"[#*$%&|<>]+"

# What a rule may test: shares of a text's words, characters or lines, so that length alone decides nothing.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
CUTS = 40


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of each whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    twice or more in the text, the first occurrence included. Windows are
    compared by 64-bit hash. Columns of the added names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    without = lambda pattern: F.length(content) - F.length(F.regexp_replace(content, pattern, ""))
    counted = with_computed(df, {"stat__words": words(F.col(text)), "stat__lines": lines})
    counted = with_computed(counted, {"stat__windows": window_hashes("stat__words", WINDOW)})
    counted = with_computed(
        counted,
        {
            "n_words": F.size("stat__words").cast("long"),
            "word_chars": F.length(F.array_join("stat__words", "")).cast("long"),
            "n_symbols": without(SYMBOLS).cast("long"),
            "n_upper": without(r"\p{Lu}+").cast("long"),
            "n_marks": without(r"[!?]+").cast("long"),
            "n_distinct_words": F.size(F.array_distinct("stat__words")).cast("long"),
            "n_dup_lines": (F.size("stat__lines") - F.size(F.array_distinct("stat__lines"))).cast("long"),
            # Only texts that repeat a window need the windows in order of their hash.
            "stat__sorted": F.when(
                F.size(F.array_distinct("stat__windows")) < F.size("stat__windows"),
                F.sort_array(
                    F.transform(
                        "stat__windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))
                    )
                ),
            ),
        },
    ).drop("stat__words", "stat__lines", "stat__windows")
    window_at = lambda at: F.get("stat__sorted", at)["window"]
    same = lambda item, at: F.coalesce(item["window"] == window_at(at), F.lit(False))
    repeated = F.filter("stat__sorted", lambda item, at: same(item, at - 1) | same(item, at + 1))
    counted = with_computed(
        counted, {"stat__starts": F.sort_array(F.transform(repeated, lambda item: item["at"]))}
    ).drop("stat__sorted")
    covered = F.aggregate(
        F.transform(
            "stat__starts",
            lambda start, at: F.least(
                F.lit(WINDOW), F.coalesce(F.get("stat__starts", at + 1) - start, F.lit(WINDOW))
            ),
        ),
        F.lit(0),
        lambda total, some: total + some,
    )
    return with_computed(
        counted, {"n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")}
    ).drop("stat__starts")


def base_failed() -> Column:
    """Texts too short or too repetitive for any rule to save."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _grow(rows: list, precision: float) -> list[tuple]:
    """Add the condition with the largest information gain until only bad rows match."""
    rule: list[tuple] = []
    while len(rule) < 4:
        bad = sum(r[1] for r in rows)
        if not bad or bad == len(rows):
            break
        before, best = math.log2(bad / len(rows)), (0.0, None)
        for measure in range(len(rows[0][0])):
            of_all, of_bad = Counter(), Counter()
            for values, is_bad in rows:
                of_all[values[measure]] += 1
                of_bad[values[measure]] += is_bad
            for above in (True, False):
                n = p = 0
                for cut in sorted(of_all, reverse=above):
                    n, p = n + of_all[cut], p + of_bad[cut]
                    gain = p * (math.log2(p / n) - before) if p else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (measure, above, cut))
        if best[1] is None:
            break
        rule.append(best[1])
        rows = [r for r in rows if _matches(best[1:], r[0])]
    return rule


def _matches(rule, values) -> bool:
    return all(values[m] >= cut if above else values[m] <= cut for m, above, cut in rule)


def _purity(rule: list[tuple], rows: list) -> tuple[float, int]:
    """Share of bad rows among those that match, after one good row more; and the bad rows matched."""
    hit = [is_bad for values, is_bad in rows if _matches(rule, values)]
    return sum(hit) / (len(hit) + 1), sum(hit)


def decision_list(rows: list[tuple], precision: float = 0.9) -> list[list[tuple]]:
    """Cover the bad rows one rule at a time.

    ``rows`` are (measures as whole numbers, 1 if bad). Two thirds of the rows
    grow a rule; the others prune its last conditions and decide whether it
    is precise enough to keep. The rows a rule covers are set aside.
    """
    grow = [r for i, r in enumerate(rows) if i % 3]
    prune = [r for i, r in enumerate(rows) if not i % 3]
    rules: list[list[tuple]] = []
    while len(rules) < 12:
        rule = _grow(grow, precision)
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _purity(r, prune)[0])
        matched = _purity(rule, grow + prune)
        if _purity(rule, prune)[0] < precision * 0.8 or matched[0] < precision or matched[1] < 5:
            break
        rules.append(rule)
        grow = [r for r in grow if not _matches(rule, r[0])]
        prune = [r for r in prune if not _matches(rule, r[0])]
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> list[Column]:
    """Conditions, in order, that mark a text as bad; learned from at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The driver gets
    one short row of statistics for each sampled document, never its text.
    Without labelled documents the list is empty.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    sample = bounded_sample(known.agg(F.min("quality").alias("quality")), "doc_id", rows)
    measured = (
        text_statistics(docs.select("doc_id", "text").join(sample, "doc_id"))
        .where(~base_failed())
        .selectExpr("doc_id", "quality", *(f"{e} as {m}" for m, e in MEASURES.items()))
        .collect()
    )
    measured.sort(key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["doc_id"]))
    cuts = []
    for measure in MEASURES:
        ordered = sorted(r[measure] for r in measured)
        cuts.append(sorted({ordered[len(ordered) * i // CUTS] for i in range(CUTS)} if ordered else []))
    binned = [
        (
            tuple(sum(r[m] >= cut for cut in cuts[i]) for i, m in enumerate(MEASURES)),
            int(r["quality"] == 0),
        )
        for r in measured
    ]
    expressions, conditions = list(MEASURES.values()), []
    for rule in decision_list(binned):
        tests = []
        for measure, above, bin_ in rule:
            # Bin k holds the values from cut k - 1 up to cut k.
            edge = bin_ - 1 if above else bin_
            if 0 <= edge < len(cuts[measure]):
                sign = ">=" if above else "<"
                tests.append(f"({expressions[measure]}) {sign} {cuts[measure][edge]!r}D")
        if tests:
            conditions.append(F.expr(" and ".join(tests)))
    return conditions


def apply_rules(df: DataFrame, rules: list[Column], text: str = "text") -> DataFrame:
    """Add the text's statistics, ``base_failed``, ``rule`` (the first that matched, or null) and ``kept``."""
    verdict = F.lit(None).cast("int")
    for number, condition in reversed(list(enumerate(rules, 1))):
        verdict = F.when(condition, F.lit(number)).otherwise(verdict)
    return (
        text_statistics(df, text)
        .withColumns({"base_failed": base_failed(), "rule": verdict})
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
