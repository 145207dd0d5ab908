"""Which language each stretch of a text is written in.

Words are runs of letters of one script.  The script leaves only the languages
that are written in it; each of them scores the word by its letter triples.  The
best path through all words, with a fixed price for every change of language
(Viterbi), labels the spans of a text, so one odd word changes nothing while a
quoted paragraph gets its own span.

The model is a fixed-size table of letter-triple frequencies per language, counted
over all labelled texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import text_slices, tidy
from sparkmine.llm.words import text_bytes
from sparkmine.runtime import ship_by_value

ship_by_value(__name__)

# First code point of each script's letters; a range ends where the next begins.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"),
    (0x3190, "other"), (0x3400, "han"), (0xA000, "other"), (0xA720, "latin"), (0xA800, "other"), (0xAC00, "hangul"),
    (0xD7FF, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "other"), (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
# No letter has a code point from here on.
CODE_POINTS = 0x40000
BUCKETS = 1 << 16
# A script counts as a language's own from this share of its letters on.
SCRIPT_SHARE = 0.02
# Price of a change of language, in nats: about three clear words.
SWITCH_PENALTY = 20.0
UNDETERMINED = "und"
# Text whose words are scored at once, and text whose paths are found together, in bytes.
SCORED_BYTES, PATH_BYTES = 1 << 20, 6 << 20


@dataclass
class Letters:
    """Per code point: its script from 1 on (0: neither letter nor mark), whether it is a mark, and its lower case."""

    script: np.ndarray
    mark: np.ndarray
    lower: np.ndarray


def letter_tables() -> Letters:
    """Tables over all code points below ``CODE_POINTS``."""
    script, lower = np.zeros(CODE_POINTS, np.uint8), np.arange(CODE_POINTS, dtype=np.uint32)
    mark = np.zeros(CODE_POINTS, bool)
    ends = [lo for lo, _ in SCRIPT_RANGES[1:]] + [CODE_POINTS]
    for (lo, name), hi in zip(SCRIPT_RANGES, ends):
        script[lo:hi] = 1 + SCRIPTS.index(name)
    for i in range(CODE_POINTS):
        c = chr(i)
        kind = unicodedata.category(c)[0]
        mark[i] = kind == "M"
        if kind not in "LM":
            script[i] = 0
        elif len(small := c.lower()) == 1:
            lower[i] = ord(small)
    return Letters(script, mark, lower)


@dataclass
class LetterRuns:
    """Words of a run of texts: bounds in code points, text number, script; letter-triple bucket of every letter."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    script: np.ndarray
    buckets: np.ndarray
    first_bucket: np.ndarray
    text_start: np.ndarray


def letter_runs(texts: pa.Array, letters: Letters) -> LetterRuns:
    """Split a ``large_string`` column without nulls into words of one script; marks count only beside a letter."""
    data, bounds = text_bytes(texts)
    starts_char = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    text_start = starts_char[bounds]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    points = np.where(points < CODE_POINTS, points, 0)
    script = letters.script[points]
    change = np.ones(len(points) + 1, bool)
    change[1:-1] = script[1:] != script[:-1]
    change[text_start] = True
    edge = np.flatnonzero(change)
    start, end = edge[:-1], edge[1:]
    if len(start):
        only_marks = np.logical_and.reduceat(letters.mark[points], start)
        script[np.repeat(only_marks, end - start)] = 0
    word = script[start] > 0
    start, end = start[word], end[word]

    is_letter = script > 0
    lower = letters.lower[points]
    before, after = np.zeros_like(lower), np.zeros_like(lower)
    before[1:], after[:-1] = lower[:-1], lower[1:]
    before[start] = 0
    after[end - 1] = 0
    before, lower, after = before[is_letter], lower[is_letter], after[is_letter]
    mixed = (before * np.uint32(0x9E3779B1) ^ lower * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) + after * np.uint32(0x27D4EB2F)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    sizes = end - start
    return LetterRuns(
        start, end, np.searchsorted(text_start, start, side="right") - 1, script[start],
        (mixed >> np.uint32(16)).astype(np.int32), np.cumsum(sizes) - sizes, text_start,
    )


@dataclass
class LanguageModel:
    """Log frequency of each letter-triple bucket per language, and the scripts each language uses."""

    languages: list[str]
    log_share: np.ndarray  # buckets x languages, float32
    scripts: np.ndarray  # (scripts + 1) x languages, bool


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Count letter triples per language over all rows of ``labelled`` (``text``, ``lang``).

    Rows with a null text or language are ignored.  Each task sends one count per
    language and bucket it met; the summed table, languages times ``BUCKETS``, is
    all that reaches the driver.
    """
    letters = letter_tables()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in text_slices(whole, "text", SCORED_BYTES)):
            runs = letter_runs(batch["text"], letters)
            coded = batch["lang"].dictionary_encode()
            langs = coded.indices.to_numpy(zero_copy_only=False)
            of_word = langs[runs.text]
            sizes = runs.end - runs.start
            of_letter = np.repeat(of_word, sizes)
            for i, lang in enumerate(coded.dictionary.to_pylist()):
                total = seen.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                total[:BUCKETS] += np.bincount(runs.buckets[of_letter == i], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(
                    runs.script[of_word == i], weights=sizes[of_word == i], minlength=len(SCRIPTS) + 1
                ).astype(np.int64)
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])],
                ["lang", "bucket", "n"],
            )

    rows = (
        labelled.select("text", "lang").dropna()
        .mapInArrow(tidy(counts), "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[rows["bucket"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    shares, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(
        languages,
        np.log(shares / shares.sum(axis=0)).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1),
    )


def word_scores(runs: LetterRuns, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of every word in every language, above that of its best one, and the best one's own.

    Languages of other scripts score far below.  A word in a script that no language uses
    scores zero everywhere: it takes the language around it.
    """
    if not len(runs.start):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0)
    scores = np.stack(
        [np.add.reduceat(model.log_share[:, i][runs.buckets], runs.first_bucket) for i in range(len(model.languages))], axis=1
    )
    fits, top = model.scripts[runs.script], scores.max(axis=1)
    scores = np.where(fits, scores, -np.inf)
    best = scores.max(axis=1, keepdims=True)
    known = np.isfinite(best)
    relative = np.where(known, np.maximum(scores - np.where(known, best, 0), -4 * SWITCH_PENALTY), 0)
    return relative.astype(np.float32), np.where(known[:, 0], best[:, 0], top)


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Language number of every word on each text's best path.

    ``scores`` holds the words of all texts in order, ``sizes`` the words per text.
    The path advances by one word in all texts at once, longest texts first.
    """
    order = np.argsort(-sizes, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    longest = int(sizes.max(initial=0))
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
    step_start = np.r_[0, np.cumsum(active)]
    at = np.arange(len(scores)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = step_start[at] + np.repeat(place, sizes)
    by_step = np.empty_like(scores)
    by_step[at] = scores

    best = np.zeros((len(sizes), scores.shape[1]), np.float64)
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for t in range(longest):
        now = slice(step_start[t], step_start[t + 1])
        held = best[: active[t]]
        if t:
            source[now] = held.argmax(axis=1)
            changed = held.max(axis=1, keepdims=True) - penalty
            np.greater(changed, held, out=switched[now])
            np.maximum(held, changed, out=held)
        held += by_step[now]
    state = best.argmax(axis=1)
    labels = np.empty(len(scores), np.int16)
    for t in range(longest - 1, -1, -1):
        now = slice(step_start[t], step_start[t + 1])
        own = state[: active[t]]
        labels[now] = own
        moved = switched[now][np.arange(len(own)), own]
        state[: active[t]] = np.where(moved, source[now], own)
    return labels[at]


@dataclass
class Labelled:
    """Labelled words of a run of texts."""

    text: np.ndarray  # text number of every word
    label: np.ndarray  # language number of every word
    start: np.ndarray  # bounds of every word, in characters of its text
    end: np.ndarray
    letters: np.ndarray  # texts x languages
    likelihood: np.ndarray  # of every text, each word in the language that fits it best


def label_words(batch: pa.RecordBatch, model: LanguageModel, letters: Letters, penalty: float) -> Labelled:
    """Label every word of the ``text`` column of ``batch``."""
    sizes, scores, starts, ends, fits = [], [], [], [], []
    for part in text_slices(batch, "text", SCORED_BYTES):
        runs = letter_runs(part["text"], letters)
        sizes.append(np.bincount(runs.text, minlength=part.num_rows))
        relative, best = word_scores(runs, model)
        scores.append(relative)
        fits.append(np.bincount(runs.text, weights=best, minlength=part.num_rows))
        starts.append((runs.start - runs.text_start[runs.text]).astype(np.int32))
        ends.append((runs.end - runs.text_start[runs.text]).astype(np.int32))
    sizes, start, end = np.concatenate(sizes), np.concatenate(starts), np.concatenate(ends)
    label = best_path(np.concatenate(scores), sizes, penalty)
    text = np.repeat(np.arange(len(sizes)), sizes)
    letters_in = np.zeros((len(sizes), len(model.languages)))
    np.add.at(letters_in, (text, label), end - start)
    return Labelled(text, label, start, end, letters_in, np.concatenate(fits))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label the spans of every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id, lang_pred, score, spans``.  ``spans``
    lists ``lang, start, end`` in characters, from the first to the last letter of
    each stretch.  ``lang_pred`` has the most letters (the first by name on a tie)
    and ``score`` is its share of them.  A null text, a text without letters, or a
    model without languages gives ``und``, score 0 and no spans.  Repeated rows and
    null ids stay as they are; other columns are ignored.
    """
    letters, languages = letter_tables(), model.languages

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", PATH_BYTES)):
            found = label_words(batch, model, letters, penalty)
            text, label, total = found.text, found.label, found.letters.sum(axis=1)
            edge = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (label[1:] != label[:-1])][: len(text)])
            last = np.r_[edge[1:], len(text)][: len(edge)] - 1
            names = pa.array(languages, pa.string())
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(label[edge])), pa.array(found.start[edge]), pa.array(found.end[last])], ["lang", "start", "end"]
            )
            bounds = np.r_[0, np.cumsum(np.bincount(text[edge], minlength=batch.num_rows))].astype(np.int32)
            top = found.letters.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([languages[i] if n else UNDETERMINED for i, n in zip(top, total)], pa.string()),
                    pa.array(found.letters.max(axis=1) / np.maximum(total, 1)),
                    pa.ListArray.from_arrays(pa.array(bounds), spans),
                ],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>"
    if not languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
            F.array().cast("array<struct<lang:string,start:int,end:int>>").alias("spans"),
        )
    return docs.select("doc_id", "text").mapInArrow(tidy(rows), schema)


def in_known_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The rows of ``docs`` written in languages of the model, one or several; all columns stay.

    A text fits when its letter triples are likelier, each word in the language that suits it best,
    than triples drawn at random.  Texts in other languages or scripts go, and so do texts without letters.
    """
    letters, at_random = letter_tables(), -np.log(BUCKETS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch, "text", PATH_BYTES):
                found = label_words(part, model, letters, penalty)
                n = found.letters.sum(axis=1)
                yield batch.slice(at, part.num_rows).filter(pa.array((n > 0) & (found.likelihood > at_random * n)))
                at += part.num_rows

    return docs.mapInArrow(tidy(rows), docs.schema) if model.languages else docs.limit(0)
