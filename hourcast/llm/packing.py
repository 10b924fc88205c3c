"""Pack tokenized documents into training sequences by harmonic classes.

A document's ids are cut into pieces: whole sequences first, then one piece per
binary digit of what is left, down to `min_piece`, then a short tail.  A piece
of up to capacity / k tokens belongs to the class whose bins hold k pieces
(k a power of two).  Every class fills its bins on its own, always with k
pieces, so workers need only the piece counts of each class and bucket to
number their bins.  The fewer than k pieces that a class has left over share
the last few sequences.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.session import materialize
from hourcast.sources.tables import read_table

#: Spaces other than single blanks and line ends between words, where a word's ids depend on its surroundings.
_ODD_SPACE = re.compile(r"[^\S \n]")
_CACHED_WORDS = 400_000

#: Stands for a single id wherever a text has it.
END_OF_TEXT = {"<|endoftext|>": 50256}

#: How the public byte-level vocabulary splits text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class _WordIds(dict):
    """Ids of words with the text `before` them, as little-endian bytes; forgets all when full."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(self.before + word)
        return ids


class ByteBpe:
    """Byte-level BPE ids of a rank file, as little-endian unsigned 32-bit integers.

    Text is split before it is merged, and a single blank or line end between
    two words is always such a split, so words are encoded once and looked up
    after that.  Texts with other white space or `END_OF_TEXT` are encoded as a whole.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        coder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self._whole = lambda text: np.array(coder.encode_ordinary(text), "<u4").tobytes()
        self._marked = lambda text: np.array(coder.encode(text, allowed_special="all"), "<u4").tobytes()
        word = coder._core_bpe.encode_ordinary if hasattr(coder, "_core_bpe") else coder.encode_ordinary
        self._inner = _WordIds(lambda text: array("I", word(text)).tobytes(), " ")
        self._first = _WordIds(lambda text: array("I", word(text)).tobytes(), "")

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in END_OF_TEXT):
            return self._marked(text)
        if ("  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[:1] in " \n" or text[-1:] in " \n"
                or _ODD_SPACE.search(text)):
            return self._whole(text)
        inner, first = self._inner.__getitem__, self._first
        lines = []
        for line in text.split("\n"):
            head, *rest = line.split(" ")
            lines.append(first[head] + b"".join(map(inner, rest)))
        return first["\n"].join(lines)


def cut_lengths(total: int, capacity: int, min_piece: int) -> list[int]:
    """Piece lengths of a document: whole sequences, binary digits, then a tail below `min_piece`."""
    out = [capacity] * (total // capacity)
    rest, size = total % capacity, capacity // 2
    while rest and size >= min_piece:
        if rest >= size:
            out.append(size)
            rest -= size
        size //= 2
    return out + [rest] * (rest > 0)


def cut_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 1,
                  min_piece: int = 64) -> DataFrame:
    """Pieces of each document's ids, with the CRC-32 of their little-endian 32-bit form."""

    def cut(batches):
        coder = ByteBpe(rank_file)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = coder.encode(text or "") + end
                    total, start = len(ids) // 4, 0
                    for n in cut_lengths(total, capacity, min_piece):
                        rows.append((doc, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), total))
                        start += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fill_bins(pieces: DataFrame, capacity: int = 2048, buckets: int = 256) -> DataFrame:
    """Give every piece (doc_id, start, length) its `sequence_id` and gapless `offset`.

    Pieces are numbered within their class by bucket, so the only table that is
    gathered has one row per class and bucket.
    """
    slot = F.expr("cast(power(2, ceil(log2(length))) as long)")
    dealt = pieces.withColumn("_slot", slot).withColumn("_bucket", F.expr(f"pmod(xxhash64(doc_id, start), {buckets})"))
    counts = dealt.groupBy("_slot", "_bucket").agg(F.count("*").alias("_n"))
    in_slot = Window.partitionBy("_slot")
    counts = counts.select(
        "_slot", "_bucket",
        (F.sum("_n").over(in_slot.orderBy("_bucket")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(in_slot).alias("_total"))
    classes = counts.select("_slot", "_total").distinct().withColumn("_k", F.expr(f"{capacity} div _slot"))
    classes = classes.withColumn("_bins", F.expr("_total div _k")).withColumn("_left", F.expr("_total % _k * _slot"))
    largest_first = Window.orderBy(F.desc("_slot"))
    classes = classes.select(
        "_slot", "_k", "_bins",
        (F.sum("_bins").over(largest_first) - F.col("_bins")).alias("_first_bin"),
        (F.sum("_left").over(largest_first) - F.col("_left")).alias("_left_before"),
        F.sum("_bins").over(Window.partitionBy()).alias("_all_bins"))
    # At most one row per class and bucket: bounded, however many pieces there are.
    ranks = F.broadcast(counts.drop("_total").join(classes, "_slot"))
    order = Window.partitionBy("_slot", "_bucket").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = dealt.withColumn("_row", F.row_number().over(order)).join(ranks, ["_slot", "_bucket"])
    ranked = ranked.withColumn("_rank", F.expr("_before + _row - 1")).withColumn("sequence_id", F.expr(
        f"if(_rank < _bins * _k, _first_bin + _rank div _k,"
        f" _all_bins + (_left_before + (_rank - _bins * _k) * _slot) div {capacity})"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("_slot"), "_rank")
    ranked = ranked.withColumn("offset", F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
    return ranked.select(*pieces.columns, "sequence_id", "offset")


def pack(docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 1, min_piece: int = 64) -> DataFrame:
    """Pack documents (doc_id, text; more columns are ignored) into sequences of at most `capacity` tokens.

    `capacity` and `min_piece` are powers of two.  One row per piece.  A null or
    empty text is the end id alone.  Rows that repeat an id are packed each on
    their own; a null id stays null.  No documents give no rows.
    """
    return fill_bins(materialize(cut_documents(docs, rank_file, capacity, end_id, min_piece)), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the public byte-level vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, data_dir, "documents"), vocabulary)
