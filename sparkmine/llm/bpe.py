"""Byte-pair encoding and decoding of whole text columns with a given vocabulary.

A text is split into short pieces (a word with its leading space, a run of
digits, of punctuation, of white space).  Inside a piece, parts start as single
bytes; the neighbouring pair that was learned first is merged again and again.
For short pieces the parts and the ranks of neighbouring pairs lie in one
contiguous row each: find the smallest rank, delete the boundary there, look up
the two ranks beside it.  Distinct pieces of equal length are rows of one matrix,
so each such step is done for thousands of pieces at once.  Long pieces keep their
ranks in a heap instead, since scanning them again and again would take quadratic
time.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkmine.llm.common import Rows, text_slices, tidy
from sparkmine.runtime import ship_by_value

ship_by_value(__name__)

# The split of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
# Longest piece, in bytes, that is merged by scanning its rank row.
SHORT_PIECE = 48
# Text split into pieces at once, in bytes.
ENCODED_BYTES = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary as arrays, small enough to travel with every task."""

    byte_ids: np.ndarray  # token of each single byte
    pairs: np.ndarray  # sorted: left id * 2**32 + right id
    pair_ranks: np.ndarray  # rank of each of ``pairs``
    merged: np.ndarray  # token made by the merge of each rank
    token_bytes: np.ndarray  # bytes of all tokens, end to end
    token_bounds: np.ndarray
    special: dict[str, int]  # strings that are one token wherever they occur

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, ``NO_PAIR`` where they don't merge."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NO_PAIR)


def read_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in special}
    texts |= {i: t.encode() for t, i in special.items()}
    ordered = [texts.get(i, b"") for i in range(max(texts) + 1)]
    return Vocabulary(
        byte_ids=np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32),
        pairs=pairs[order],
        pair_ranks=order.astype(np.int32),
        merged=np.array([vocab[a + b] for a, b in merges], np.int32),
        token_bytes=np.frombuffer(b"".join(ordered), np.uint8),
        token_bounds=np.r_[0, np.cumsum([len(t) for t in ordered])],
        special=special,
    )


def merge_short(parts: np.ndarray, vocab: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge pieces of one length, a row of ``parts`` each; yields row numbers with their tokens."""
    rows = np.arange(len(parts))
    ranks = vocab.ranks(parts[:, :-1], parts[:, 1:])
    while parts.shape[1] > 1:
        at = ranks.argmin(axis=1)
        rank = ranks[np.arange(len(rows)), at]
        done = rank == NO_PAIR
        if done.any():
            yield rows[done], parts[done]
            rows, parts, ranks, at, rank = rows[~done], parts[~done], ranks[~done], at[~done], rank[~done]
        if not len(rows):
            return
        each, width = np.arange(len(rows)), parts.shape[1]
        parts[each, at] = vocab.merged[rank]
        place = np.arange(width - 1)
        parts = parts[each[:, None], place + (place > at[:, None])]
        if width == 2:
            break
        place = np.arange(width - 2)
        ranks = ranks[each[:, None], place + (place >= at[:, None])]
        has_left, has_right = at > 0, at < width - 2
        left, right = each[has_left], each[has_right]
        ranks[left, at[has_left] - 1] = vocab.ranks(parts[left, at[has_left] - 1], parts[left, at[has_left]])
        ranks[right, at[has_right]] = vocab.ranks(parts[right, at[has_right]], parts[right, at[has_right] + 1])
    yield rows, parts


def merge_long(piece: bytes, vocab: Vocabulary) -> np.ndarray:
    """Merge one piece of any length with a heap of ranked pairs over a linked list of parts."""
    parts = vocab.byte_ids[np.frombuffer(piece, np.uint8)]
    heap = [(r, i) for i, r in enumerate(vocab.ranks(parts[:-1], parts[1:]).tolist()) if r != NO_PAIR]
    heapq.heapify(heap)
    parts = parts.tolist()
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    ranked = dict((i, r) for r, i in heap)

    def refresh(i: int) -> None:
        j = after[i]
        rank = NO_PAIR if j >= len(parts) else vocab.ranks(np.array([parts[i]]), np.array([parts[j]]))[0]
        ranked.pop(i, None)
        if rank != NO_PAIR:
            ranked[i] = int(rank)
            heapq.heappush(heap, (int(rank), i))

    while heap:
        rank, i = heapq.heappop(heap)
        if ranked.get(i) != rank:
            continue
        gone = after[i]
        parts[i], parts[gone] = int(vocab.merged[rank]), -1
        ranked.pop(gone, None)
        after[i] = after[gone]
        if after[i] < len(parts):
            before[after[i]] = i
        refresh(i)
        if before[i] >= 0:
            refresh(before[i])
    return np.array([p for p in parts if p >= 0], np.int32)


def encode_pieces(pieces: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of distinct pieces, end to end, and the bounds of each piece."""
    raw = [p.encode() for p in pieces]
    whole = [i for i, p in enumerate(pieces) if p in vocab.special]
    found = [(np.array([i]), np.array([[vocab.special[pieces[i]]]], np.int32)) for i in whole]
    lengths = np.array([len(r) for r in raw], np.int64)
    lengths[whole] = 0
    for n in np.unique(lengths[(lengths > 0) & (lengths <= SHORT_PIECE)]).tolist():
        rows = np.flatnonzero(lengths == n)
        data = np.frombuffer(b"".join([raw[i] for i in rows]), np.uint8).reshape(-1, n)
        found += [(rows[part], ids) for part, ids in merge_short(vocab.byte_ids[data], vocab)]
    found += [(np.array([i]), merge_long(raw[i], vocab)[None]) for i in np.flatnonzero(lengths > SHORT_PIECE)]
    sizes = np.zeros(len(pieces) + 1, np.int64)
    for rows, ids in found:
        sizes[rows + 1] = ids.shape[1]
    bounds = np.cumsum(sizes)
    tokens = np.empty(bounds[-1], np.int32)
    for rows, ids in found:
        tokens[bounds[rows][:, None] + np.arange(ids.shape[1])] = ids
    return tokens, bounds


def gather(values: np.ndarray, bounds: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The runs ``values[bounds[i]:bounds[i + 1]]`` of all ``items``, end to end."""
    sizes = bounds[items + 1] - bounds[items]
    ends = np.cumsum(sizes)
    return values[np.repeat(bounds[items] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def encode_texts(texts: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all ``texts``, end to end, and the bounds of each text."""
    import regex

    split = regex.compile(PIECES).findall
    special = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")") if vocab.special else None
    pieces: list[str] = []
    ends = [0]
    for text in texts:
        if special and special.search(text):
            for part in special.split(text):
                pieces += [part] if part in vocab.special else split(part)
        else:
            pieces += split(text)
        ends.append(len(pieces))
    coded = pa.array(pieces, pa.string()).dictionary_encode()
    tokens, bounds = encode_pieces(coded.dictionary.to_pylist(), vocab)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.r_[0, np.cumsum(bounds[codes + 1] - bounds[codes])]
    return gather(tokens, bounds, codes), sizes[ends]


def _encode(vocab: Vocabulary) -> Rows:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", ENCODED_BYTES)):
            tokens, bounds = encode_texts(batch["text"].to_pylist(), vocab)
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "token_ids"])

    return rows


def _decode(vocab: Vocabulary) -> Rows:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch["token_ids"]:
                if ids.is_valid:
                    data = gather(vocab.token_bytes, vocab.token_bounds, ids.values.to_numpy(zero_copy_only=False).astype(np.int64))
                    texts.append(data.tobytes().decode("utf-8", "replace"))
                else:
                    texts.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["token_ids"], pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"]
            )

    return rows


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def encode_documents(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``doc_id, token_ids`` of every row of ``docs`` (``doc_id``, ``text``).

    Whole texts are encoded, with no tokens added around them.  Null and empty
    texts have no tokens; repeated rows and null ids stay as they are; other
    columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(tidy(_encode(vocab)), f"doc_id {_id_type(docs)}, token_ids array<int>")


def decode_documents(encoded: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``text`` to ``doc_id, token_ids``: the tokens' bytes, end to end, read as UTF-8.

    Bytes that are no UTF-8 become the replacement character; ids outside the
    vocabulary raise an error; null lists give null.
    """
    schema = f"doc_id {_id_type(encoded)}, token_ids array<int>, text string"
    return encoded.select("doc_id", "token_ids").mapInArrow(tidy(_decode(vocab)), schema)


def encode_and_decode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """:func:`decode_documents` of :func:`encode_documents`, in one pass of one worker per task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(vocab)(_encode(vocab)(batches))

    return docs.select("doc_id", "text").mapInArrow(tidy(rows), f"doc_id {_id_type(docs)}, token_ids array<int>, text string")
