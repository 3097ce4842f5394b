"""Encoding and decoding equal the sentencepiece library's on every text."""

import hashlib
import os
import random
import time

import pytest

from carestrata.llm.piece_merges import TextCoder, decode_ids, encode_documents, piece_vocabulary, token_digests

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def odd_texts():
    """Texts made up to reach rare merges: runs, mixed scripts, byte fallback, marks and control names."""
    rng = random.Random(5)
    letters = "aaab eerst  \n\t▁ingon0011==--__//éß😀中\x00　...<s>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += [c * n for c in (" ", "a", "=", "ab", "\n", "▁ ") for n in range(1, 90)]
    return texts + ["", " ", "�", "<s></s><unk>", "<0x0A>", "🏴 x", " " * 5000 + "end", "中文" * 3000, "word " * 20000]


def test_ids_and_text_equal_the_library(library):
    vocabulary = piece_vocabulary()
    texts = odd_texts()
    for text, (ids, n, decoded) in zip(texts, TextCoder(vocabulary)(texts), strict=True):
        expected = library.encode(text)
        assert ids == ",".join(map(str, expected)), repr(text[:60])
        assert n == len(expected)
        assert decoded == decode_ids(expected, vocabulary) == library.decode(expected)


def test_long_words_take_seconds(library):
    rng = random.Random(9)
    # Made up to look like encoded binary data, and runs of one letter.
    texts = ["".join(rng.choices("ABCabcdefghijklmnoprstuvé+/019", k=400_000)), "a" * 100_000 + "中" + "=" * 5000, "ingtheand" * 3000]
    start = time.monotonic()
    coded = list(TextCoder(piece_vocabulary())(texts))
    assert time.monotonic() - start < 60
    for text, (ids, _, _) in zip(texts, coded):
        assert ids == ",".join(map(str, library.encode(text)))


def test_tables_with_nulls_repeats_and_clashing_columns(spark, library):
    rows = [(1, None, "x", 5), (2, "", "y", 5), (3, "Hello  world", "z", 5), (3, "Hello  world", "z", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    vocabulary = piece_vocabulary()
    ids = ",".join(map(str, library.encode("Hello  world")))
    n = ids.count(",") + 1
    got = sorted(tuple(r) for r in encode_documents(docs, vocabulary).collect())
    assert got == [(1, "", 0, ""), (2, "", 0, ""), (3, ids, n, "Hello  world"), (3, ids, n, "Hello  world")]
    digests = {r.doc_id: r for r in token_digests(docs, vocabulary).collect()}
    assert digests[3].ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert digests[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert token_digests(docs.limit(0), vocabulary).count() == 0
