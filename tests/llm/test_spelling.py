from collections import Counter

import numpy as np
import pytest

from sparkmine.llm import spelling


def edits(word, letters):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    changed = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return (cut | changed | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}) - {word}


def brute(words):
    letters = {c for w in words for c in w}
    near = {w: [x for x in edits(w, letters) if x in words] for w in words}
    best = {w: min(((-words[x], x) for x in near[w]), default=(0, None)) for w in words}
    form = {w: b[1] if -b[0] >= 2 * words[w] and b[1] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("max_blocks", [spelling.MAX_BLOCKS, 80])
def test_variants_match_brute_force(spark, max_blocks):
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abé😀"), rng.integers(1, 8))): int(rng.choice([1, 2, 3, 5, 9, 40, 200])) for _ in range(1500)}
    long_word = "ab" * 3000
    words |= {long_word: 4, long_word[:-1]: 9, long_word[:70] + "b" + long_word[71:]: 2, "z": 1}
    df = spark.createDataFrame([*words.items(), (None, 3), ("", 2), ("q", None)], "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df, max_blocks=max_blocks).collect()}
    short = {w: n for w, n in words.items() if len(w) < 100}
    assert {w: got[w] for w in short} == brute(short)
    assert len(got) == len(words)
    assert got[long_word] == (long_word[:-1], long_word[:-1], 4, 2, 9)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = ["Straße STRAßE straße", "naïve-naïve naïve", None, "", "ÉCOLE ÉCOLE école ÉCOLE", "tiny tiny tiny", "twice1twice"] + ["often"] * 500
    got = {r.word: r.n for r in spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == Counter({"straße": 3, "naïve": 3, "École": 3, "often": 500})
