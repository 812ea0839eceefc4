"""Token ids of documents in Parquet files that allow reading metadata or single documents alone."""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words and pieces that a process remembers.
CACHED = 800_000
# Python splits at these, tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
END_ID = 1

# Small row groups and pages let a reader skip to the documents it wants by the page index on doc_id.
# Ids have few distinct values, so they go through a dictionary; pages that outgrow it are delta-encoded.
FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": 1 << 20,
    "compression": "zstd",
}


# Byte-level vocabularies write visible Latin-1 characters as themselves, and other bytes as U+0100 and up.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {
    byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)
}


class Remembered(dict):
    """Results of a function by argument, started afresh when there are too many."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self.function = function

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[key] = value = self.function(key)
        return value


class PieceEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of every piece it has met.

    Tokenizers that lower-case a text and then cut it into pieces by one pattern, each a
    word of its own to the vocabulary, are applied piece by piece: most
    pieces recur. All others encode whole texts.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(vocabulary)
        parts = json.loads(vocabulary)
        self.special = [token["content"] for token in parts["added_tokens"]]
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        by_piece = steps == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
        self.pattern = (
            regex.compile(cuts[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
            if by_piece and cuts[0]["invert"]
            else None
        )
        self.model = self.whole.model
        self.words = Remembered(self._encode_word)
        self.pieces = Remembered(self._encode_piece)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers; a null text has none."""
        text = text or ""
        if not self.pattern or any(token in text for token in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        # The tokenizer lower-cases letter by letter, without Greek's special form at the end of words.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        words = text.split() if not SEPARATORS.search(text) else [text]
        return b"".join(map(self.words.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(word)))

    def _encode_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PieceEncoder:
    return PieceEncoder(vocabulary)


def write_tokens(docs: DataFrame, location: str, vocabulary_file: str, end_id: int = END_ID) -> None:
    """Encode ``text`` and write ``doc_id``, ``n_tokens``, ``part`` and ``ids`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; an empty or null text holds nothing
    else. ``part`` numbers the files in order. The texts are put in order before they
    are encoded, and each task encodes its own.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = [encoder.encode(text) + end for text in some.column(2).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")),
                )
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(sizes), lists],
                    names=["doc_id", "part", "n_tokens", "ids"],
                )

    (
        docs.select("doc_id", "text")
        .orderBy("doc_id")
        .select("doc_id", F.spark_partition_id().alias("part"), "text")
        .mapInArrow(encode, "doc_id long, part int, n_tokens long, ids array<int>")
        .write.options(**FORMAT)
        .parquet(location)
    )


def with_start(rows: DataFrame) -> DataFrame:
    """Replace ``part`` by ``start``, the number of ids in all documents before.

    Needs no more than ``doc_id``, ``part`` and ``n_tokens``, so the ids stay unread
    unless ``rows`` asks for them.
    """
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = F.sum("part_tokens").over(before(Window.orderBy("part")))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("part_start"))
    within = F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("doc_id", "n_tokens")))
    return (
        rows.withColumn("start", F.coalesce(within, F.lit(0)))
        .join(F.broadcast(parts), "part")
        .withColumn("start", F.col("part_start") + F.col("start"))
        .drop("part", "part_start")
    )


def token_checksums(spark: SparkSession, location: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers)."""

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in ids], dtype="int64")

    rows = spark.read.parquet(location)
    return with_start(rows.select("doc_id", "part", "n_tokens", checksum("ids").alias("ids_crc32")))
