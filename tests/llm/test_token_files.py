"""Token files: round trips in order and by key."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from payprep.llm.token_files import KeyHash, read_document, read_token_files, write_token_files


def _tokenizer(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_read_back_in_order_and_by_key(spark, scratch, name):
    texts = ["the first text", None, "", "spaces   and\n\n \n lines ", "the first text", "é" * 3000, "<|endoftext|> as text"]
    keys = [7, 3, -2, 900, 5, 41, None]
    docs = spark.createDataFrame([(k, t, k) for k, t in zip(keys, texts, strict=True)], "doc_id long, text string, key long")
    write_token_files(docs, f"{scratch}/files", _tokenizer(name))
    coder = Tokenizer.from_str(_tokenizer(name))
    coder.encode_special_tokens = True
    expected = {k: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for k, t in zip(keys, texts, strict=True)}
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -2, 3, 5, 7, 41, 900]
    start = 0
    for row in rows:
        assert row.start == start
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        start += len(expected[row.doc_id])
    for k in keys[:-1]:
        assert read_document(spark, f"{scratch}/files", k).tolist() == expected[k]
    assert read_document(spark, f"{scratch}/files", 8) is None


def test_equal_keys_stay_together(spark, scratch):
    docs = spark.createDataFrame([("b", "x"), ("a", "y"), ("b", "x")], "id string, body string")
    write_token_files(docs, f"{scratch}/files", _tokenizer("byte_bpe_50k.json"), key="id", text="body")
    assert sorted(r.id for r in read_token_files(spark, f"{scratch}/files", key="id").collect()) == ["a", "b", "b"]
    assert len(read_document(spark, f"{scratch}/files", "b")) == 2


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/files", _tokenizer("byte_bpe_50k.json"))
    assert read_token_files(spark, f"{scratch}/files").collect() == []


def test_key_hash_is_minimal_and_perfect():
    hashes = np.unique(np.random.default_rng(3).integers(0, 2**64, 50_000, np.uint64))
    assert sorted(KeyHash.of(hashes)(hashes).tolist()) == list(range(len(hashes)))
    assert KeyHash.of(hashes[:0])(hashes[:3]).tolist() == [-1, -1, -1]
