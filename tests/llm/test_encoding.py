"""Byte-level encoding against a public tokenizer library, and its round trip."""

from __future__ import annotations

import os

import pytest
import tiktoken
from corpus import frame, texts

from cuadre.llm.bpe import RANK_FILE, SPLIT_PATTERN, Encoder, decode, encode, read_ranks


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokens):
    values = texts()
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    docs = frame(spark, values)
    for row in decode(encode(docs, tokens), tokens).collect():
        text = values[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode("utf-8")
    assert encode(docs.where("false"), tokens).count() == 0


def test_merge_that_opens_an_earlier_one():
    # "ab" joins last, and only then can the earlier "abcd" be formed.
    tokens = [bytes([b]) for b in range(256)] + [b"cd", b"abcd", b"ab"]
    encoder = Encoder(tokens, r"\w+|\W")
    ids, counts = encoder.encode(["abcd", "abab cd"])
    assert counts.tolist() == [1, 4]
    assert ids.tolist() == [257, 258, 258, 32, 256]
