import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm import bpe, jobs
from sparkmine.runtime import literal_table


@pytest.fixture(scope="module")
def vocab():
    return bpe.read_vocabulary(jobs.tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.tokenizer_path())


def ids_of(texts, vocab):
    tokens, bounds = bpe.encode_texts(texts, vocab)
    return [tokens[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def test_same_tokens_as_the_tokenizers_library(vocab, library):
    rng = random.Random(6)
    signs = "aeinorst  \n\t'sé中1,.<|>ß  \x1c\x85🙂İ"
    texts = ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(3000)]
    texts += ["x  <|endoftext|>  y<|endoftext|>", "<|endoftext|>", "", "a" * 5000, "ab" * 3000 + " the" * 50, "we'll they've I'm", "=" * 300, "supercalifragilisticexpialidocious" * 3]
    assert ids_of(texts, vocab) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_every_character_splits_as_in_the_library(vocab, library):
    texts = [f"a{chr(c)}b {chr(c)} 1{chr(c)}" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    wrong = [hex(i) for i, (a, b) in enumerate(zip(ids_of(texts, vocab), library.encode_batch(texts, add_special_tokens=False))) if a != b.ids]
    assert wrong == []


def test_documents_round_trip(spark, vocab, library, sf0001):
    odd = literal_table(spark, [(None, "null id"), (7, None), (7, None), (8, "")], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionByName(odd).withColumn("token_ids", F.lit(0))
    rows = bpe.decode_documents(bpe.encode_documents(docs, vocab), vocab).collect()
    once = bpe.encode_and_decode(docs, vocab).collect()
    assert sorted(map(str, once)) == sorted(map(str, rows))
    want = sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())
    assert sorted((str(r["doc_id"]), r["text"]) for r in rows) == want
    assert all(r["token_ids"] == library.encode(r["text"], add_special_tokens=False).ids for r in rows)
    assert bpe.encode_documents(docs.limit(0), vocab).count() == 0
    assert os.path.basename(jobs.tokenizer_path("/x")) == "byte_bpe_50k.json"
