"""Exact Jaccard similarity join of documents on word shingles, by grouped prefixes.

Two documents can only be similar if they share one of their first shingles in
a common order. The join therefore looks at such prefixes, and it looks at them in groups:
documents with equal sets are one document, and documents of one family with the same size and
the same bounds are compared as one group before any of their members is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.texts import with_computed
from postpulse.session import broadcast_if_small

WIDTH = 5
# Sets are linked from a Jaccard similarity of 0.8 on: 5 * common >= 4 * union.
# Shingles that one task compares at a time.
BUCKET_SHINGLES = 2_000_000
# The part of a set, in hash order, that the first and cheapest filter looks at.
FIRST_PART = 0.3
COMMONNESS_SLOTS = 1 << 16
LEADER_SHINGLES = 8

SET_SCHEMA = "doc_id long, shingles array<long>"


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of a text as sorted 64-bit hashes; A-Z count as a-z.

    A text of fewer words is one shingle, a text without words none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    width = min(WIDTH, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - width + 1 + i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [shingle_set(text) for text in frame["text"]]
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            }
        )


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [shingle_set(text).view(np.int64) for text in frame["text"]]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "shingles": sets})


def _pack(ids: np.ndarray, sets: list[np.ndarray], buckets: int) -> pd.DataFrame:
    """Deal the shingles of a batch of documents out to buckets.

    What two documents of the batch share is settled here and sent on once, as
    'known', so a shingle that very many documents hold stays small.
    """
    owners = np.repeat(ids, [len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    same = shingles[1:] == shingles[:-1]
    shared = np.append(same, False) | np.append(False, same)
    settled, counts = np.unique(owners[shared], return_counts=True)
    known = np.unique(shingles[shared])
    single, owners = shingles[~shared], owners[~shared]
    short = lambda x: (x >> np.uint64(32)).astype(np.uint32)
    own_bucket, known_bucket = single % np.uint64(buckets), known % np.uint64(buckets)
    order, known_order = np.lexsort((owners, own_bucket)), np.argsort(known_bucket, kind="stable")
    single, owners, own_bucket = single[order], owners[order], own_bucket[order]
    known, known_bucket = known[known_order], known_bucket[known_order]
    # Bucket 0 also takes the counts that are settled already.
    filled = np.unique(np.concatenate([own_bucket, known_bucket, np.zeros(1, np.uint64)]))
    own_edges = np.append(np.searchsorted(own_bucket, filled), len(single))
    known_edges = np.append(np.searchsorted(known_bucket, filled), len(known))
    rows = []
    for at, bucket in enumerate(filled):
        part = slice(own_edges[at], own_edges[at + 1])
        rows.append(
            {
                "bucket": bucket,
                "buckets": buckets,
                "shingles": short(single[part]).tobytes(),
                "owners": owners[part].tobytes(),
                "known": short(known[known_edges[at] : known_edges[at + 1]]).tobytes(),
                "settled": settled.tobytes() if not bucket else b"",
                "counts": counts.tobytes() if not bucket else b"",
            }
        )
    return pd.DataFrame(rows)


def _count_shared(frame: pd.DataFrame) -> pd.DataFrame:
    """How many of its shingles in this bucket each document shares with any other."""
    joined = lambda column, kind: np.frombuffer(b"".join(frame[column]), kind)
    shingles, owners, known = joined("shingles", "u4"), joined("owners", "i8"), joined("known", "u4")
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    same = shingles[1:] == shingles[:-1]
    shared = np.append(same, False) | np.append(False, same) if len(shingles) else np.zeros(0, bool)
    shared |= np.isin(shingles, known)
    ids, counts = np.unique(owners[shared], return_counts=True)
    ids, counts = np.append(ids, joined("settled", "i8")), np.append(counts, joined("counts", "i8"))
    part = ids % int(frame["buckets"].iloc[0])
    return pd.DataFrame(
        [
            {"part": p, "ids": ids[part == p].tobytes(), "counts": counts[part == p].tobytes()}
            for p in np.unique(part)
        ],
        columns=["part", "ids", "counts"],
    )


def _add_up(frame: pd.DataFrame) -> pd.DataFrame:
    ids, where = np.unique(np.frombuffer(b"".join(frame["ids"]), "i8"), return_inverse=True)
    counts = np.frombuffer(b"".join(frame["counts"]), "i8")
    return pd.DataFrame({"doc_id": ids, "shared": np.bincount(where, counts, len(ids)).astype(np.int64)})


def shared_counts(sets: DataFrame, total: int, part: float = 1.0) -> DataFrame:
    """``doc_id`` and ``shared``: how many of a set's first shingles other sets have among theirs.

    ``sets`` has ``doc_id`` and either ``text`` or ``shingles``; ``part`` is the share of
    each set that counts, in hash order. The count may be slightly too high, as
    shingles are compared by a part of their hash; it is never too low.
    """
    buckets = int(total * part / BUCKET_SHINGLES) + 1

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, batch, size = [], [], 0
            for doc_id, content in zip(frame["doc_id"], frame.iloc[:, 1]):
                whole = content.view(np.uint64) if isinstance(content, np.ndarray) else shingle_set(content)
                batch.append(whole[: int(np.ceil(part * len(whole)))])
                ids.append(doc_id)
                size += len(batch[-1])
                if size > BUCKET_SHINGLES:
                    yield _pack(np.array(ids, np.int64), batch, buckets)
                    ids, batch, size = [], [], 0
            yield _pack(np.array(ids, np.int64), batch, buckets)

    return (
        sets.mapInPandas(
            pack,
            "bucket int, buckets int, shingles binary, owners binary, known binary, settled binary, counts binary",
        )
        .groupBy("bucket")
        .applyInPandas(_count_shared, "part int, ids binary, counts binary")
        .groupBy("part")
        .applyInPandas(_add_up, "doc_id long, shared long")
    )


def _commonness(sets: DataFrame) -> np.ndarray:
    """Counts of all shingles in a fixed number of slots; very common shingles stand out."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COMMONNESS_SLOTS, np.int64)
        for frame in frames:
            for shingles in frame["shingles"]:
                counts += np.bincount(shingles & (COMMONNESS_SLOTS - 1), minlength=COMMONNESS_SLOTS)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": used, "n": counts[used]})

    total = np.zeros(COMMONNESS_SLOTS, np.int64)
    for slot, n in sets.mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        total[slot] = n
    return total


def _prefixes(sets: DataFrame, commonness: np.ndarray) -> DataFrame:
    """The first fifth of every set and one shingle more, with the least common first.

    ``standing`` is the mean commonness of the whole set.
    """
    shared = sets.sparkSession.sparkContext.broadcast(commonness)

    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prefixes, standing = [], []
            for shingles in frame["shingles"]:
                common = shared.value[shingles & (COMMONNESS_SLOTS - 1)]
                standing.append(float(np.mean(common)))
                order = np.lexsort((shingles, common))
                prefixes.append(shingles[order[: len(shingles) // 5 + 1]])
            yield frame[["doc_id", "n", "reach"]].assign(standing=standing, prefix=prefixes)

    return sets.select("doc_id", "n", "reach", "shingles").mapInPandas(
        first, "doc_id long, n long, reach long, standing double, prefix array<long>"
    )


SIMILAR = "5 * common >= 4 * (size(of_a) + size(of_b) - common)"


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with both sets and the size of what they have in ``common``."""
    pairs = pairs.checkpoint()
    side = lambda name: sets.join(
        broadcast_if_small(pairs.select(F.col(name).alias("doc_id")).distinct()), "doc_id", "left_semi"
    ).select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = side("a").join(broadcast_if_small(pairs), "a").join(side("b"), "b")
    return with_computed(both, {"common": F.size(F.array_intersect("of_a", "of_b"))})


def _leaders(prefixes: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A leader for every document that has one (``doc_id``, ``leader``), and the links found on the way.

    A document's first choice is, among those it shares a prefix shingle with, the one whose shingles
    are the most common; in a family of near copies, that is a text much like the one they all stem
    from. The choices lead on to the head of the family, which is preferred if it has
    three quarters of the document's shingles.
    """
    few = prefixes.select(
        "doc_id", "standing", F.explode(F.slice(F.reverse("prefix"), 1, LEADER_SHINGLES)).alias("shingle")
    )
    leaders = few.groupBy("shingle").agg(
        F.max(F.struct("standing", "doc_id"))["doc_id"].alias("leader"), F.count("*").alias("members")
    )
    choices = (
        few.join(leaders.where("members > 1").drop("members"), "shingle")
        .where("doc_id <> leader")
        .groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(F.max(F.struct("count", "leader"))["leader"].alias("leader"))
        .checkpoint()
    )
    # A leader stands above those that choose it, so following the choices ends at a head.
    heads, moved = choices, True
    while moved:
        above = heads.select(F.col("doc_id").alias("leader"), F.col("leader").alias("head"))
        heads = heads.select("doc_id", "leader").join(above, "leader", "left").checkpoint()
        moved = not heads.where("head is not null").isEmpty()
        heads = heads.select("doc_id", F.coalesce("head", "leader").alias("leader"))
    pairs = choices.unionByName(heads).distinct().selectExpr("doc_id as a", "leader as b")
    compared = (
        _compare(pairs, sets)
        .selectExpr("a", "b", "common", "size(of_a) as n", f"{SIMILAR} as linked")
        .join(prefixes.select(F.col("doc_id").alias("b"), "standing"), "b")
        .checkpoint()
    )
    near = F.expr("4 * common >= 3 * n")
    preferred = F.struct(near, F.when(near, F.col("standing")).otherwise(F.col("common")), "b")
    chosen = compared.where("2 * common >= n").groupBy(F.col("a").alias("doc_id")).agg(F.max(preferred)["b"].alias("leader"))
    return chosen, compared.where("linked").select("a", "b")


def _families(leaders: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents in families of two or more, described by what their family has in common, and more links.

    The common ground of a family are the shingles that more than half of its members have. Returns
    ``doc_id``, ``family``, ``common`` (how many of its shingles are common ground) and ``outside``
    (the others). The member closest to the common ground is compared with all others of its family.
    """
    families = sets.select("doc_id").join(leaders, "doc_id", "left").select(
        "doc_id", F.coalesce("leader", "doc_id").alias("family")
    )
    several = families.groupBy("family").agg(F.count("*").alias("members")).where("members > 1")
    members = sets.select("doc_id", "shingles").join(families.join(several, "family"), "doc_id").checkpoint()
    ground = (
        members.select("family", "members", F.explode("shingles").alias("shingle"))
        .groupBy("family", "members", "shingle")
        .count()
        .where("2 * count > members")
        .groupBy("family")
        .agg(F.collect_list("shingle").alias("ground"))
    )
    nothing = F.array().cast("array<bigint>")
    described = (
        with_computed(
            members.join(ground, "family", "left"),
            {"outside": F.array_except("shingles", F.coalesce("ground", nothing))},
        )
        .select("doc_id", "family", (F.size("shingles") - F.size("outside")).cast("long").alias("common"), "outside")
        .checkpoint()
    )
    closest = described.groupBy("family").agg(
        F.max(F.struct(F.col("common") - F.size("outside"), "doc_id"))["doc_id"].alias("b")
    )
    pairs = described.select("family", F.col("doc_id").alias("a")).join(broadcast_if_small(closest.checkpoint()), "family")
    return described, _compare(pairs.where("a <> b").select("a", "b"), sets).where(SIMILAR).select("a", "b")


def _open_pairs(prefixes: DataFrame, families: DataFrame, settled: DataFrame) -> DataFrame:
    """Pairs that may be similar and aren't yet known to be connected.

    Similar documents share a prefix shingle, and have no more in common than the ``reach`` of either.
    The smaller one has it early, within its first ninth. Within a family more is known: unless two
    documents share a shingle outside the common ground, they have no more in common than
    either has with that ground. So every document is looked up by its prefix and by what it has outside.

    Two documents with the same lookup right before a shared one have met there already,
    so near copies meet at the first of many shared shingles. For this, every lookup comes after those where at
    least the same pairs meet; where it can't, the one before doesn't count.

    Members with the same family, size, bounds and lookup before are one group at a shingle.
    Groups are paired first; only those that may be similar and aren't wholly in one
    component are expanded to their members.
    """
    outside = F.coalesce("outside", F.array().cast("array<bigint>"))
    first_ninth = (F.col("n") - F.ceil(8 * F.col("n") / 9) + 1).cast("int")
    parted = with_computed(
        prefixes.join(families, "doc_id", "left")
        .join(settled.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n",
            "reach",
            F.coalesce("family", "doc_id").alias("family"),
            F.coalesce("common", "n").alias("common"),
            F.coalesce("component", "doc_id").alias("component"),
            "prefix",
            outside.alias("outside"),
        ),
        {"soon": F.slice("prefix", F.lit(1), first_ninth)},
    )
    part = lambda shingles, inside, early: F.transform(
        shingles,
        lambda x: F.struct(x.alias("shingle"), F.lit(inside).alias("inside"), F.lit(early).alias("early")),
    )
    members = with_computed(
        parted,
        {
            "lookups": F.concat(
                part(F.array_except("outside", "soon"), False, False),
                part(F.array_intersect("soon", "outside"), False, True),
                part(F.array_except("soon", "outside"), True, True),
                part(F.array_except(F.array_except("prefix", "soon"), "outside"), True, False),
            )
        },
    )

    def with_before(lookup, at):
        before = F.get("lookups", at - 1)
        counts = before["early"] | ~lookup["early"]
        return F.struct(
            lookup["shingle"].alias("shingle"),
            lookup["inside"].alias("inside"),
            lookup["early"].alias("early"),
            F.when(counts, before["shingle"]).alias("before"),
        )

    alike = ["family", "inside", "early", "n", "reach", "common", "before"]
    members = members.select(
        "doc_id", "n", "reach", "family", "common", "component", F.inline(F.transform("lookups", with_before))
    ).withColumn("kin", F.xxhash64(*alike, F.col("before").isNull()))
    span = [F.min("component").alias("first"), F.max("component").alias("last")]
    mixed = members.groupBy("shingle").agg(*span).where("first < last").select("shingle")
    members = members.join(mixed, "shingle").checkpoint()
    groups = members.groupBy("shingle", "kin", *alike).agg(*span)
    pairs = groups.alias("x").join(
        groups.alias("y"),
        F.expr(
            """x.shingle = y.shingle and x.kin <= y.kin
            and (x.before is null or y.before is null or x.before <> y.before)
            and (x.first <> y.first or x.last <> y.last or x.first <> x.last)
            and 9 * least(x.reach, y.reach) >= 4 * (x.n + y.n)
            and (x.family = y.family and not x.inside
                 or (x.early or x.n > y.n) and (y.early or y.n > x.n))
            and (x.family <> y.family or not x.inside
                 or 9 * least(x.common, y.common) >= 4 * (x.n + y.n))"""
        ),
    )
    others = members.select(
        "shingle",
        F.col("kin").alias("other_kin"),
        F.col("doc_id").alias("other"),
        F.col("component").alias("other_component"),
    )
    return (
        members.select("shingle", "kin", "doc_id", "component")
        .join(pairs.selectExpr("x.shingle", "x.kin", "y.kin as other_kin"), ["shingle", "kin"])
        .join(others, ["shingle", "other_kin"])
        .where("component <> other_component")
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .distinct()
    )


def _merge(settled: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links; these are followed between whole components."""
    of = lambda name: settled.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    between = (
        links.join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
        .distinct()
    )
    merged = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("root"))
    alone = merged.join(settled, merged["component"] == settled["node"], "left_anti")
    return (
        settled.join(merged, "component", "left")
        .select("node", F.coalesce("root", "component").alias("component"))
        .unionByName(alone.select(F.col("component").alias("node"), F.col("root").alias("component")))
    )


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id reachable over links, for every document.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; no such link is missed. Texts without words
    are linked with nothing. Equal sets are compared as one. Rows that repeat
    an id stay rows of their own. Rows without an id are linked with nothing and have no
    component. Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    unnamed = docs.where("doc_id is null").select(F.lit(0).cast("long").alias("doc_id"), "text")
    summary = texts.mapInPandas(_summaries, "doc_id long, n_shingles long, content binary").checkpoint()
    same = (
        summary.where("n_shingles > 0")
        .groupBy("n_shingles", "content")
        .agg(F.min("doc_id").alias("first_id"))
        .checkpoint()
    )
    total = summary.agg(F.sum("n_shingles")).first()[0] or 0

    # Similar sets have four fifths in common. Of any three tenths, at least one tenth is then shared.
    plausible = (
        same.withColumnRenamed("first_id", "doc_id")
        .join(shared_counts(texts, total, FIRST_PART), "doc_id")
        .where("10 * shared >= n_shingles")
        .select("doc_id")
        .checkpoint()
    )
    sets = (
        texts.join(broadcast_if_small(plausible), "doc_id", "left_semi")
        .mapInPandas(_sets, SET_SCHEMA)
        .checkpoint()
    )
    sets = (
        sets.join(shared_counts(sets, total).withColumnRenamed("shared", "reach"), "doc_id")
        .withColumn("n", F.size("shingles").cast("long"))
        .where("5 * reach >= 4 * n")
        .withColumn("reach", F.least("reach", "n"))
        .checkpoint()
    )
    prefixes = _prefixes(sets, _commonness(sets)).checkpoint()
    leaders, links = _leaders(prefixes, sets)
    families, more_links = _families(leaders, sets)
    settled = connected_components(links.unionByName(more_links))
    compared = _compare(_open_pairs(prefixes, families, settled), sets)
    components = _merge(settled, compared.where(SIMILAR).select("a", "b").checkpoint())
    return (
        summary.join(same, ["n_shingles", "content"], "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .unionByName(
            unnamed.mapInPandas(_summaries, "doc_id long, n_shingles long, content binary").selectExpr(
                "cast(null as bigint) as doc_id", "n_shingles", "cast(null as bigint) as component_id"
            )
        )
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates, and of each group of them the one with the least id.

    Of rows that share an id, one stays. Rows without an id all stay.
    """
    kept = near_duplicate_components(docs).where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    with_rows = lambda ids: docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")
    unnamed = docs.where("doc_id is null")
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return with_rows(kept).unionByName(unnamed)
    once = with_rows(kept.where("count = 1")).unionByName(unnamed)
    return once.unionByName(with_rows(repeated).dropDuplicates(["doc_id"]))
