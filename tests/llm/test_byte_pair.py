"""Byte-level BPE against the public library, and round trips."""

import hashlib
import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from payprep.llm.byte_pair import SPLIT_PATTERN, BytePairCoder, decode_ids, encode_texts, parse_ranks

with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
    DATA = file.read()
RANKS = parse_ranks(DATA)
CODER = BytePairCoder(RANKS)
LIBRARY = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})

# Made-up fragments: white space of several kinds, contractions, scripts and symbols.
FRAGMENTS = st.sampled_from([" ", "  ", "\n", "\t", "\r\n", "\x85", "　", "\x1c", "a", "the", " and", "'ll", "'s", "Zürich", "漢字", "٣", "12", "!?", "—", "😀", "é", "​"])


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), max_size=5))
def test_ids_equal_the_library(texts):
    ids, offsets = CODER.encode(texts)
    for i, text in enumerate(texts):
        own = ids[offsets[i] : offsets[i + 1]]
        assert own.tolist() == LIBRARY.encode_ordinary(text)
        assert CODER.decode(own.astype(np.int64)).tobytes() == text.encode()


def test_long_pieces_use_the_same_merges():
    pieces = ["ab" * 3000, "thethe" * 100, "x" * 257, "straße" * 60]
    ids, offsets = CODER.encode(pieces)
    for i, piece in enumerate(pieces):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == LIBRARY.encode_ordinary(piece)


def test_documents_round_trip_with_odd_rows(spark):
    texts = [None, "", "plain words here", "plain words here", "  two  spaces \n", "é" * 5000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = decode_ids(encode_texts(docs, DATA), DATA).collect()
    assert len(out) == len(rows)
    for row in out:
        assert bytes(row.decoded) == (row.text or "").encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == LIBRARY.encode_ordinary(row.text or "")
    assert hashlib.sha256(bytes(out[0].ids)).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, DATA), DATA).collect() == []
