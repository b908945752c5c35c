"""Token counts against the tokenizers library. All texts are made up for the test."""

import os
import random

import tokenizers

from tablefit.llm.common import corpus_session
from tablefit.llm.token_counts import safe_parts, token_counts


def test_counts_equal_the_library(spark):
    corpus_session(spark)
    rng = random.Random(0)
    letters = "aest rvml d'  \n\t1½é.!\"😀漢　́Ʌ\U000105c0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["", " ", "'r", "''s", "I'll 'll'd", "\0\0a", "a  <|endoftext|> b<|endoftext|>", "<|endoftext", "a" * 5000, "word " * 5000, " \n" * 3000, "x"]
    rows = [*enumerate(texts), (None, "no id"), (7, None), (7, "x")]
    found = token_counts(spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n_tokens int").coalesce(1)).collect()
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert [tuple(r) for r in found] == expected


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_long_texts_are_cut_where_words_never_join():
    text = "one  two\n\nthree 'tis " * 20 + "x" * 50
    parts = list(safe_parts(text, 10))
    assert "".join(parts) == text and len(parts) > 20
    assert all(part[0].isspace() and not before[-1].isspace() for before, part in zip(parts, parts[1:]))
