"""Byte-pair encoding of distinct words over a shared trie, and decoding.

The encoding of a prefix is the encoding of a shorter prefix plus one last token: the
only token that ends there and that the merges keep apart from the token before it.
So each trie node needs just the id of its last token, and a prefix that many words
share is encoded once.  Texts are encoded with ``add_special_tokens=False`` rules.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from matchlake.llm.arrow_text import map_batches, slices, text_array
from matchlake.llm.bpe import WORD_END_PATTERN, Vocabulary, WordCache, encode_around, pre_tokens

ENDING = 3
SHORT = (2, 1)
# The upper trie stays for later batches.
KEPT_DEPTH = 9
KEPT_NODES = 400_000


class TrieEncoder:
    """Encodes pre-tokens of a word-end vocabulary by walking their trie depth first."""

    def __init__(self, path: str):
        vocabulary = Vocabulary(path)
        self.special, self.ids = vocabulary.special, vocabulary.ids
        self.token = {i: t for t, i in self.ids.items()}
        self.merge_rank: dict[tuple[bytes, bytes], int] = {}
        for rank, pair in enumerate(vocabulary.merges):
            self.merge_rank.setdefault(pair, rank)
        # How long the tokens that end a given way can be, longest first; shorter tokens are looked up apart.
        sizes: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) >= ENDING:
                sizes.setdefault(token[-ENDING:], set()).add(len(token))
        self.sizes = {ending: tuple(sorted(found, reverse=True)) for ending, found in sizes.items()}
        self.nodes: dict[bytes, bytes] = {}
        self.whole: dict[bytes, bool] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pattern = regex.compile(WORD_END_PATTERN)

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a short piece by applying the merges in order; a final ``\\n`` belongs to the letter before it."""
        parts = [word[i : i + 1] for i in range(len(word))]
        if len(parts) > 1 and parts[-1] == b"\n":
            parts[-2:] = [parts[-2] + b"\n"]
        rank = self.merge_rank.get
        while len(parts) > 1:
            ranks = [rank(pair, 1 << 60) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stays_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two tokens when they meet."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > 500_000:
                self.apart.clear()
            known = self.apart[left, right] = self.merged(left + right) == [left, right]
        return known

    def is_whole(self, token: bytes) -> bool:
        """Whether the merges really build ``token`` from its letters."""
        known = self.whole.get(token)
        if known is None:
            known = self.whole[token] = self.merged(token) == [token]
        return known

    def last_token(self, word: bytes, end: int, lasts: list[bytes]) -> bytes:
        """The last token of ``word[:end]``; ``lasts`` holds those of all shorter prefixes."""
        ids, apart = self.ids, self.apart
        for size in self.sizes.get(word[max(0, end - ENDING) : end], ()) + SHORT:
            start = end - size
            if start < 0:
                continue
            token = word[start:end]
            if token in ids and token != b"\n":
                fits = apart.get((lasts[start], token)) if start else self.is_whole(token)
                if self.stays_apart(lasts[start], token) if fits is None else fits:
                    return token
        raise ValueError(f"the vocabulary lacks the letters of {word[:end]!r}")

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of each distinct word.

        Sorted order is the trie's depth-first order: between neighbours, the states of the
        shared prefix stay on the stack, and only the new nodes below it are computed.
        """
        out: dict[bytes, list[int]] = {}
        if len(self.nodes) > KEPT_NODES:
            self.nodes.clear()
        before, lasts = b"", [b""]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word), len(lasts) - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del lasts[shared + 1 :]
            for end in range(shared + 1, len(word)):
                last = self.nodes.get(word[:end]) if end <= KEPT_DEPTH else None
                if last is None:
                    last = self.last_token(word, end, lasts)
                    if end <= KEPT_DEPTH:
                        self.nodes[word[:end]] = last
                lasts.append(last)
            # The last letter carries the word end, so it is a node of its own.
            closed = word + b"\n"
            token = self.last_token(closed, len(closed), [*lasts, b""])
            tokens, at = [token], len(closed) - len(token)
            while at > 0:
                tokens.append(lasts[at])
                at -= len(lasts[at])
            out[word] = [self.ids[t] for t in reversed(tokens)]
            before = word
        return out

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Ids of short texts; all their distinct words go through one trie."""
        plain = [t for t in texts if "<" not in t]
        others: list[str] = []
        for text in texts:
            if "<" in text:
                encode_around(text, self.specials, self.special, lambda t: others.append(t) or [])
        words = {t: [w.encode() for w in pre_tokens(t, self.pattern)] for t in [*plain, *others]}
        codes = self.encode_words(list({w for found in words.values() for w in found}))

        def ordinary(text: str) -> list[int]:
            found = words[text]
            return codes[found[0]] if len(found) == 1 else [i for w in found for i in codes[w]]

        return [ordinary(t) if "<" not in t else encode_around(t, self.specials, self.special, ordinary) for t in texts]


@lru_cache(maxsize=2)
def trie_words(path: str) -> tuple[WordCache, dict[int, str]]:
    """The word cache over the trie of ``path``, and the written form of every token, kept by each worker process."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    written = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return WordCache(TrieEncoder(path).encode_texts, np.arange(max(written) + 1, dtype=np.uint32), keep_spaces=False), written


def encode_and_decode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ids (array of int) and decoded (text).

    ``tokenizer`` is the path of a word-end vocabulary file without a decoder, so decoded
    text is the written tokens joined by spaces.  A null or empty text has no ids and
    decodes to an empty text; repeated rows stay; an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, written = trie_words(tokenizer)
        for batch in batches:
            for part in slices(batch, text_col):
                ids, lengths = cache.encode(text_array(part, text_col))
                edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                tokens = list(map(written.__getitem__, ids.tolist()))
                decoded = [" ".join(tokens[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                arrays = [part.column(id_col), pa.ListArray.from_arrays(edges, pa.array(ids.astype(np.int32))), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=[id_col, "ids", "decoded"])

    rows = df.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"`{id_col}` {kind}, ids array<int>, decoded string")
