"""Small made-up texts that cover the odd cases of every corpus operator."""

from __future__ import annotations

import os
import random

import pytest

from matchlake.llm import queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def invented_texts() -> list[str | None]:
    """Invented texts: nulls, blanks, odd white space, special strings, copies, and a very long one."""
    pick = random.Random(5)
    words = [*("stone river lamp quiet under seven window bright paper north".split()), "Ünder", "naïve", "ΑΣ", "it's", "42", "日本", "<|endoftext|>", "DON'T"]
    gaps = [" "] * 12 + ["  ", "\n", "\n\n", "\t", "\xa0", " \n "]
    texts = ["".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(1, 120))) for _ in range(60)]
    texts += [None, None, "", "   ", "\n\n", "x", "a\x00b c\x00", "e\u0301te\u0301 \u212b \ufb01", "a" * 3000, " " * 500 + "end", "<|startoftext|>Up<|endoftext|>"]
    texts += [texts[3]] * 4 + [texts[4] + " more"] + ["".join(pick.choice(words) + " " for _ in range(20_000))]
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return invented_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return queries.tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return queries.tokenizer_path(queries.WORD_TOKENIZER)
