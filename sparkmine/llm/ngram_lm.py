"""An interpolated modified Kneser-Ney model of word pairs, and text likelihood under it.

Spark counts the pairs of neighbouring words.  The counts are written to the shared
folder as sorted arrays of hashes, cut into parts by the hash of the first word, and
tasks map the parts into memory: only the pages they look at are read, and all tasks
of a machine share them.  Neither the driver nor a task ever holds the model.

The probability of a word is its discounted share after the word before it, plus what
the discounts freed times its share among the distinct pairs that end in it, which is
itself smoothed with an equal share for every known word and one unknown word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import text_slices
from sparkmine.llm.words import word_hashes
from sparkmine.runtime import ship_by_value

ship_by_value(__name__)

# Words are 48-bit hashes; as the first of a pair they are cut to 32 bits.
WORD_BITS, CONTEXT_BITS = 48, 32
# Hashes of the marks before the first and after the last word of a text.
BEGIN, END = 1, 2
PARTS_BITS = 8
SLICE_BYTES = 6 << 20


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word and text end, hash of what stands before it, and the bounds of each text."""
    hashes, bounds = word_hashes(texts)
    words = np.insert((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.r_[0, words[:-1]]
    before[bounds[:-1]] = BEGIN
    return words, before >> (WORD_BITS - CONTEXT_BITS) | (before == BEGIN), bounds


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of each run of texts with their number, in order of the first word."""
    for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE_BYTES)):
        words, context, _ = token_pairs(batch["text"])
        both = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ words.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        _, first, n = np.unique(both, return_index=True, return_counts=True)
        order = np.argsort(context[first], kind="stable")
        first, n = first[order], n[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(context[first]), pa.array(words[first]), pa.array(n)], ["context", "word", "n"]
        )


class PartWriter:
    """Writes the named arrays of one model part; they appear under their names only when complete."""

    def __init__(self, store: str, part: int) -> None:
        from pyarrow import fs

        self.files, root = fs.FileSystem.from_uri(store)
        self.prefix, self.attempt, self.open = f"{root}/{part:04d}", uuid.uuid4().hex, {}

    def add(self, name: str, values: np.ndarray) -> None:
        if name not in self.open:
            self.open[name] = self.files.open_output_stream(f"{self.prefix}.{name}.{self.attempt}")
        self.open[name].write(np.ascontiguousarray(values).tobytes())

    def close(self) -> None:
        for name, stream in self.open.items():
            stream.close()
            self.files.move(f"{self.prefix}.{name}.{self.attempt}", f"{self.prefix}.{name}")


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for c in columns:
        change[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(change)


def _write_pairs(store: str):
    """Write the pair counts and context totals of whole parts; returns what each pair adds to its second word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, seen = None, None, np.zeros(5, np.int64)
        pair, totals = np.zeros((3, 0), np.int64), np.zeros((5, 0), np.int64)

        def finished(rows: np.ndarray, contexts_done: bool) -> pa.RecordBatch:
            """Write complete pairs (context, word, n); the last context stays open unless done."""
            nonlocal totals
            context, word, n = rows
            keys = context.astype(np.uint64) << np.uint64(32) | (word >> (WORD_BITS - 32)).astype(np.uint64)
            writer.add("once", keys[n == 1])
            writer.add("often", keys[n > 1])
            writer.add("often_n", n[n > 1].astype(np.uint32))
            seen[:] += np.bincount(np.minimum(n, 5) - 1, minlength=5)
            each = np.stack([context, n, n == 1, n == 2, n > 2]).astype(np.int64)
            each = np.concatenate([totals, each], axis=1)
            if each.shape[1]:
                start = _run_starts(each[0])
                each = np.concatenate([each[:1, start], np.add.reduceat(each[1:], start, axis=1)])
            cut = each.shape[1] - (not contexts_done and each.shape[1] > 0)
            writer.add("context", each[0, :cut].astype(np.uint32))
            writer.add("context_n", each[1:, :cut].T.astype(np.int64))
            totals = each[:, cut:]
            order = np.argsort(word, kind="stable")
            word, n = word[order], n[order]
            start = _run_starts(word)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(word[start]), pa.array(np.diff(np.r_[start, len(word)])),
                    pa.array(np.add.reduceat(n, start) if len(n) else n),
                ],
                ["word", "types", "tokens"],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            data = np.stack([batch[c].to_numpy() for c in ("context", "word", "n")])
            parts = data[0] >> (CONTEXT_BITS - PARTS_BITS)
            edge = np.r_[_run_starts(parts), len(parts)]
            for lo, hi in zip(edge[:-1], edge[1:]):
                if parts[lo] != part:
                    if writer:
                        yield finished(pair, True)
                        writer.add("seen", seen)
                        writer.close()
                    part, writer, seen = parts[lo], PartWriter(store, int(parts[lo])), np.zeros(5, np.int64)
                    pair, totals = np.zeros((3, 0), np.int64), np.zeros((5, 0), np.int64)
                run = np.concatenate([pair, data[:, lo:hi]], axis=1)
                start = _run_starts(run[0], run[1])
                run = np.stack([run[0, start], run[1, start], np.add.reduceat(run[2], start)])
                pair = run[:, -1:]
                yield finished(run[:, :-1], False)
        if writer:
            yield finished(pair, True)
            writer.add("seen", seen)
            writer.close()

    return rows


def _write_words(store: str):
    """Write the word counts of whole parts; returns one row of totals per part."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, total = None, None, np.zeros(8, np.int64)
        for batch in batches:
            words, types, tokens = (batch[c].to_numpy() for c in ("word", "types", "tokens"))
            parts = words >> (WORD_BITS - PARTS_BITS)
            edge = np.r_[_run_starts(parts), len(parts)]
            for lo, hi in zip(edge[:-1], edge[1:]):
                if parts[lo] != part:
                    if writer:
                        writer.close()
                    part, writer = parts[lo], PartWriter(store, int(parts[lo]))
                writer.add("word", words[lo:hi])
                writer.add("word_n", np.stack([types[lo:hi], tokens[lo:hi]], axis=1))
            total[:3] += len(words), types.sum(), tokens.sum()
            total[3:] += np.bincount(np.minimum(types, 5) - 1, minlength=5)[:5]
        if writer:
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["total"])

    return rows


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, from how many items were seen 1, 2, 3 and 4 times.

    Corpora too small for the estimate (a number is zero, or a discount falls outside its count) get 0.5, 1 and 1.5.
    """
    n = seen[:4].astype(float)
    if n.all():
        y = n[0] / (n[0] + 2 * n[1])
        found = np.array([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)])
        if (found > 0).all() and (found <= (1, 2, 3)).all():
            return np.r_[0, found]
    return np.array([0, 0.5, 1.0, 1.5])


@dataclass
class NgramModel:
    """Totals of a trained model and the folder that holds its arrays."""

    store: str
    words: int
    tokens: int
    pair_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_types_left: float  # what the discounts of the word level freed, as a count


def train_ngram_model(texts: DataFrame, store: str) -> NgramModel:
    """Count ``texts`` (``text``) and write the model's arrays under ``store``.

    ``store`` is a new folder that every executor reaches.  A task that runs again
    writes the same arrays again, so losing an executor costs only its own work.
    Null texts count as empty: they add one text end.
    """
    from pyarrow import fs

    files, root = fs.FileSystem.from_uri(store)
    files.create_dir(root, recursive=True)
    pairs = texts.select("text").mapInArrow(_pair_rows, "context long, word long, n long")
    part = F.shiftright("context", CONTEXT_BITS - PARTS_BITS)
    added = pairs.repartition(part).sortWithinPartitions("context", "word").mapInArrow(
        _write_pairs(store), "word long, types long, tokens long"
    )
    words = added.groupBy("word").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens"))
    part = F.shiftright("word", WORD_BITS - PARTS_BITS)
    totals = words.repartition(part).sortWithinPartitions("word").mapInArrow(_write_words(store), "total array<long>")
    total = np.sum([r["total"] for r in totals.collect()] or [[0] * 8], axis=0)
    seen = np.zeros(5, np.int64)
    for f in files.get_file_info(fs.FileSelector(root)):
        if f.path.endswith(".seen"):
            seen += np.frombuffer(files.open_input_stream(f.path).read(), np.int64)
    of_word = discounts(total[3:])
    left = float(of_word[1] * total[3] + of_word[2] * total[4] + of_word[3] * total[5:].sum())
    return NgramModel(store, int(total[0]), int(total[2]), int(total[1]), discounts(seen), of_word, left)


class ModelArrays:
    """The arrays of a model, mapped into memory part by part when first asked for."""

    KINDS = {"once": np.uint64, "often": np.uint64, "often_n": np.uint32, "context": np.uint32, "context_n": np.int64,
             "word": np.int64, "word_n": np.int64}

    def __init__(self, store: str) -> None:
        from pyarrow import fs

        self.files, self.root = fs.FileSystem.from_uri(store)
        self.mapped: dict[str, np.ndarray] = {}

    def array(self, part: int, name: str) -> np.ndarray:
        key = f"{part:04d}.{name}"
        if key not in self.mapped:
            kind, info = self.KINDS[name], self.files.get_file_info(f"{self.root}/{key}")
            if not info.size:
                self.mapped[key] = np.zeros(0, kind)
            else:
                self.mapped[key] = self._map(info, kind)
        return self.mapped[key]

    def _map(self, info, kind) -> np.ndarray:
        """Map a file of a mounted folder; any other is copied into an unnamed file, which goes with its mapping."""
        import shutil
        import tempfile

        from pyarrow import fs

        if isinstance(self.files, fs.LocalFileSystem):
            return np.memmap(info.path, kind, "r")
        with self.files.open_input_stream(info.path) as source, tempfile.TemporaryFile() as copy:
            shutil.copyfileobj(source, copy)
            copy.flush()
            return np.memmap(copy, kind, "r")

    def look_up(self, keys: np.ndarray, part_shift: int, name: str, values: str | None, width: int = 1) -> np.ndarray:
        """Values stored with each of the sorted ``keys``, zeros where a key is missing; ones if there are no values."""
        out = np.zeros((len(keys), width), np.int64)
        parts = (keys >> keys.dtype.type(part_shift)).astype(np.int64)
        edge = np.r_[_run_starts(parts), len(parts)]
        for lo, hi in zip(edge[:-1], edge[1:]):
            stored = self.array(int(parts[lo]), name)
            if not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[lo:hi].astype(stored.dtype)), len(stored) - 1)
            there = np.flatnonzero(stored[at] == keys[lo:hi].astype(stored.dtype))
            out[lo + there] = 1 if values is None else self.array(int(parts[lo]), values).reshape(-1, width)[at[there]]
        return out


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 likelihood of every whole text of ``docs`` (``doc_id``, ``text``), its end included.

    Returns one row per input row: ``doc_id, n_tokens`` (words and the end), ``n_known``
    (tokens seen in training), ``base_score`` (single words with one added to every
    count) and ``score`` (the model).  A null text counts as empty, so it has one
    token; repeated rows and null ids stay as they are; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = ModelArrays(model.store)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            words, context, bounds = token_pairs(batch["text"])
            word, of_word = np.unique(words, return_inverse=True)
            types, tokens = arrays.look_up(word, WORD_BITS - PARTS_BITS, "word", "word_n", 2).T
            # Share of each word among distinct pairs, smoothed with an equal share for all.
            spread = model.word_types_left / model.pair_types if model.pair_types else 1.0
            share = (types - model.word_discounts[np.minimum(types, 3)]) / max(model.pair_types, 1) + spread / (model.words + 1)

            keys = context.astype(np.uint64) << np.uint64(32) | (words >> (WORD_BITS - 32)).astype(np.uint64)
            pair, of_pair = np.unique(keys, return_inverse=True)
            n = arrays.look_up(pair, 64 - PARTS_BITS, "often", "often_n")[:, 0]
            n = np.where(n > 0, n, arrays.look_up(pair, 64 - PARTS_BITS, "once", None)[:, 0])
            before, of_before = np.unique(context, return_inverse=True)
            total, one, two, more = arrays.look_up(before, CONTEXT_BITS - PARTS_BITS, "context", "context_n", 4).T
            d = model.pair_discounts
            freed = np.where(total > 0, (d[1] * one + d[2] * two + d[3] * more) / np.maximum(total, 1), 1.0)
            kept = (n - d[np.minimum(n, 3)])[of_pair] / np.maximum(total, 1)[of_before]

            score = np.log10(kept + freed[of_before] * share[of_word])
            base = np.log10((tokens + 1) / (model.tokens + model.words + 1))[of_word]
            starts = bounds[:-1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat((tokens > 0)[of_word].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts)),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
