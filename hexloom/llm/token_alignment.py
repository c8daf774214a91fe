"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes at certain ends.  A dictionary for each leads
from end to token; the ends that both have, in order, cut the two token lists into
groups that cover the same bytes.  In every group the two tokens that end together
are linked.  How often an id of one tokenizer is linked with an id of the other
over all texts then tells which ids mean the same.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexloom.llm.text import broadcast_if_small
from hexloom.session import checkpointed, ship_package

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level vocabularies of this kind cut texts before they merge bytes."""
LONG_TEXT = 100_000
ROWS_AT_ONCE = 500
MOST_BROADCAST_PAIRS = 1 << 20
"""Linked id pairs, of some 40 bytes each, up to which they are sent to every executor."""


class Tokenizer(NamedTuple):
    """``encode`` turns a text, after one space, into an array of ids; ``pieces`` are the bytes of every id."""

    encode: Callable[[str], np.ndarray]
    pieces: list[bytes]


def byte_level_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others in order for the letters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _byte_level(data: bytes) -> Tokenizer:
    """A byte-level BPE.

    Where ids follow the order of merges, texts of usual length are encoded by the
    faster of two libraries.  It can't take very long white space, so long texts
    are left to the other.
    """
    import tiktoken
    from tokenizers import Tokenizer as Model

    file, letters = json.loads(data), byte_level_letters()
    special = {t["content"] for t in file["added_tokens"]}
    ids = {t: i for t, i in file["model"]["vocab"].items() if t not in special}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in file["model"]["merges"]]
    in_order = [ids[m] for m in merges] == list(range(256, 256 + len(merges)))
    usual = in_order and file["pre_tokenizer"].get("type") == "ByteLevel" and file["normalizer"] is None

    slow = Model.from_str(data.decode())
    slow.encode_special_tokens = True  # their strings in a text are ordinary text
    pieces = [b""] * slow.get_vocab_size()
    for token, i in ids.items():
        pieces[i] = bytes(map(letters.__getitem__, token))
    ranks = {pieces[i]: i for i in ids.values()}
    fast = tiktoken.Encoding("merges", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}) if usual else None

    def encode(text: str) -> np.ndarray:
        if fast and len(text) < LONG_TEXT:
            return np.array(fast.encode_ordinary(" " + text), np.int64)
        return np.array(slow.encode(" " + text, add_special_tokens=False).ids, np.int64)

    return Tokenizer(encode, pieces)


def _sentence_pieces(data: bytes) -> Tokenizer:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=data)
    pieces = [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Tokenizer(lambda text: np.array(model.encode(text), np.int64), pieces)  # it adds the space itself


def open_tokenizer(data: bytes) -> Tokenizer:
    """The tokenizer in a file's bytes: byte-level BPE as JSON, or else a SentencePiece model."""
    return _byte_level(data) if data.startswith(b"{") else _sentence_pieces(data)


class Aligned(NamedTuple):
    """A text's numbers of tokens, its groups as text, and its links."""

    n_first: int
    n_second: int
    groups: str
    links: np.ndarray


NOTHING = Aligned(0, 0, "", np.zeros(0, np.int64))


class Aligner:
    """Aligns texts by two tokenizers."""

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.tokenizers = first, second
        self.sizes = [np.array(list(map(len, t.pieces))) for t in self.tokenizers]
        # How an id of either tokenizer is written within a group and at its end.
        self.written = [f"{i}{mark}" for t, end in zip(self.tokenizers, "|;") for i in range(len(t.pieces)) for mark in ("," + end)]

    def align(self, text: str | None) -> Aligned:
        """The alignment of a text after one space; of nothing if it is empty or a tokenizer alters it."""
        whole = (" " + text).encode() if text else b""
        both = [t.encode(text) for t in self.tokenizers] if text else []
        if not text or any(b"".join(map(t.pieces.__getitem__, ids.tolist())) != whole for t, ids in zip(self.tokenizers, both)):
            return NOTHING
        first, second = both
        # Ends are small numbers, so a dictionary from end to the index after its token is an array.
        index_of_end = np.zeros((2, len(whole) + 1), np.int64)
        for index, ids, sizes in zip(index_of_end, both, self.sizes):
            index[np.cumsum(sizes[ids])] = np.arange(1, len(ids) + 1)
        cuts = index_of_end[:, np.flatnonzero(index_of_end.all(axis=0))]
        before = np.hstack([[[0], [0]], cuts[:, :-1]])
        in_group = cuts - before
        # Tokens stand in order of groups, those of the first tokenizer before those of the second.
        line = np.empty(len(first) + len(second), np.int64)
        places = [np.arange(len(first)) + np.repeat(before[1], in_group[0]), np.arange(len(second)) + np.repeat(cuts[0], in_group[1])]
        line[places[0]], line[places[1]] = 2 * first, 2 * (second + len(self.sizes[0]))
        for place, cut in zip(places, cuts):
            line[place[cut - 1]] += 1
        groups = "".join(map(self.written.__getitem__, line.tolist()))[:-1]
        return Aligned(len(first), len(second), groups, (first[cuts[0] - 1] << 32) + second[cuts[1] - 1])


_ALIGNERS: dict[tuple[bytes, bytes], Aligner] = {}
"""Aligners of this Python process, which serves one task after another."""


def align_tokens(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """``(doc_id, n_first, n_second, groups string, links array<long>)`` for every row of ``docs``.

    ``first`` and ``second`` are the bytes of two tokenizer files.  ``groups``
    lists the ids of all groups, as in ``a1,a2|b1;a3|b2,b3``.  A link is the id of
    the first tokenizer times 2^32 plus that of the second.  A null or empty text,
    and one that either tokenizer alters, has no tokens.  Texts are read whole;
    repeated rows are answered one by one.
    """
    ship_package()
    files = docs.sparkSession.sparkContext.broadcast((first, second))
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if files.value not in _ALIGNERS:
            _ALIGNERS[files.value] = Aligner(*map(open_tokenizer, files.value))
        aligner = _ALIGNERS[files.value]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                n_first, n_second, groups, links = zip(*map(aligner.align, part["text"].to_pylist()))
                offsets = pa.array(np.cumsum([0, *map(len, links)], dtype=np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(links)))
                columns = [part["doc_id"], pa.array(n_first, pa.int64()), pa.array(n_second, pa.int64()), pa.array(groups), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_first", "n_second", "groups", "links"])

    schema = f"doc_id {doc_id}, n_first long, n_second long, groups string, links array<long>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def count_links(rows: DataFrame) -> DataFrame:
    """``(link, times, is_best)``: how often every id pair is linked, and whether none is with its second id more often."""
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
    same_second = Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("is_best", F.col("times") == F.max("times").over(same_second))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Adds to rows with ``links`` their ``n_links``, ``n_best`` and ``times_sum``, by all rows' links; drops ``links``.

    ``n_best`` counts links to the id that the second id is linked with most
    often (or one of several such), ``times_sum`` adds up how often each link
    occurs in all rows.  Rows without links have zeros.
    """
    rows = checkpointed(aligned.withColumn("place", F.monotonically_increasing_id()))
    counts = checkpointed(count_links(rows))
    found = rows.select("place", F.explode("links").alias("link"))
    rated = found.join(broadcast_if_small(counts, counts.count(), MOST_BROADCAST_PAIRS), "link")
    sums = rated.groupBy("place").agg(F.count_if("is_best").alias("n_best"), F.sum("times").alias("times_sum"))
    zero = F.lit(0).cast("long")
    whole = rows.withColumn("n_links", F.size("links").cast("long")).drop("links")
    columns = [c for c in aligned.columns if c != "links"]
    return whole.join(sums, "place", "left").select(
        *columns, "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("times_sum", zero).alias("times_sum")
    )
