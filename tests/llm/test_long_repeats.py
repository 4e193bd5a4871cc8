"""Removal of repeated passages against a plain scan of every string."""

from __future__ import annotations

import random

import pytest

from matchlake.llm import long_repeats
from matchlake.llm.long_repeats import remove_long_repeats
from matchlake.llm.run_index import RunIndex

LENGTH = 100


def plain_removal(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(text[i : i + length])
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def invented(seed: int) -> list[str | None]:
    """Invented texts that share passages, with small edits, copies and runs of one letter."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7)))
    passages = [" ".join(word() for _ in range(pick.randint(15, 60))) for _ in range(6)]
    texts: list[str | None] = [None, "", "a" * 350, "ab" * 200, "a" * 99, "b" * 100, "b" * 100]
    for _ in range(60):
        parts = [pick.choice(passages) if pick.random() < 0.5 else " ".join(word() for _ in range(pick.randint(1, 40))) for _ in range(pick.randint(1, 5))]
        text = " ".join(parts)
        if pick.random() < 0.4:
            at = pick.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return texts + [texts[20]] * 5


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_removed_bytes_equal_a_plain_scan(spark, monkeypatch, crowded):
    monkeypatch.setattr(long_repeats, "CROWDED", crowded)
    texts = invented(crowded)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: (r.n_removed, len(r.spans), bytes(r.kept)) for r in remove_long_repeats(df, LENGTH).collect()}
    assert got == dict(enumerate(plain_removal([(t or "").encode() for t in texts], LENGTH)))


def test_repeated_and_missing_ids(spark):
    """Rows that share an id are still told apart, and a repeated row counts once."""
    text = "".join(chr(97 + i * i % 23) for i in range(90)) + "0123456789" * 12
    rows = [(1, text), (1, text), (1, "other " + text), (None, text), (2, "short")]
    got = remove_long_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), LENGTH).collect()
    assert len(got) == 5
    whole = [r for r in got if r.n_bytes == len(text)]
    assert sorted((r.doc_id or 0, bytes(r.kept) == b"") for r in whole if r.doc_id is None) == [(0, True)]
    assert len({bytes(r.kept) for r in whole if r.doc_id == 1}) == 1
    assert remove_long_repeats(spark.createDataFrame([], "doc_id bigint, text string"), LENGTH).count() == 0


def test_index_finds_every_repeated_string():
    pick = random.Random(4)
    for _ in range(200):
        texts = [bytes(pick.choice(b"ab") for _ in range(pick.randint(5, 30))) for _ in range(pick.randint(1, 8))]
        seen, wanted = set(), []
        for text in texts:
            wanted.append([])
            for i in range(len(text) - 4):
                if text[i : i + 5] in seen:
                    wanted[-1].append(i)
                seen.add(text[i : i + 5])
        assert [r.tolist() for r in RunIndex(texts, 5).repeats()] == wanted
