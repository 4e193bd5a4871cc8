"""Byte-pair encoding of whole texts through a cache of encoded words.

The vocabulary and merges come from a ``tokenizers`` JSON file, and the ids equal
those of that library with ``add_special_tokens=False``.  Texts repeat most of
their words, and no token spans the gap before white space, so each distinct word
is encoded once and looked up afterwards.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# The split pattern of byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The split pattern of vocabularies that mark word ends.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# White space as Unicode defines it.
SPACES = "\t-\r \x85\xa0" + "".join(map(chr, [0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + f"{chr(0x2000)}-{chr(0x200A)}"
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
SPACE_SET = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACES}]", c))
WORD_END = "</w>"
CACHED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    others = (b for b in range(256) if b not in plain)
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Vocabulary file contents with tokens as bytes; a word end is the byte ``\\n``.

    Pre-tokens of a word-end vocabulary hold no white space, so the line break is free.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.word_ends = bool(model.get("end_of_word_suffix"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            end = self.word_ends and token.endswith(WORD_END)
            return bytes(letters[c] for c in (token[: -len(WORD_END)] if end else token)) + b"\n" * end

        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs]


class Encoder:
    """The compiled byte-pair encoder of one vocabulary file."""

    def __init__(self, path: str):
        vocabulary = Vocabulary(path)
        self.word_ends, self.special = vocabulary.word_ends, vocabulary.special
        order = [bytes([b]) for b in range(256)]
        if self.word_ends:
            order += [bytes([b]) + b"\n" for b in range(256) if b != 10]
        ranks = {token: i for i, token in enumerate(order)}
        for a, b in vocabulary.merges:
            ranks.setdefault(a + b, len(ranks))
        self.special_codes = {text: len(ranks) + i for i, text in enumerate(self.special)}
        self.ids = np.array([*(vocabulary.ids.get(token, 0) for token in ranks), *self.special.values()], np.uint32)
        pattern = r"[^\n]+\n" if self.word_ends else BYTE_LEVEL_PATTERN
        self.engine = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pre_tokens = regex.compile(WORD_END_PATTERN)

    def ordinary(self, text: str) -> list[int]:
        """Codes of ``text`` without special strings."""
        if self.word_ends:
            text = "".join([word + "\n" for word in pre_tokens(text, self.pre_tokens)])
        return self.engine.encode_ordinary(text)

    def codes(self, text: str) -> list[int]:
        """Codes of ``text``, which ``ids`` maps to token ids; special strings inside it have their own."""
        if "<" not in text:
            return self.ordinary(text)
        return encode_around(text, self.specials, self.special_codes, self.ordinary)


def pre_tokens(text: str, pattern: regex.Pattern) -> list[str]:
    """The normalised pre-tokens of a word-end vocabulary: composed, lower case, no white space."""
    if not text.isascii():
        # Letters are lowered one by one, so a final capital sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return pattern.findall(text.lower())


def encode_around(text: str, specials: re.Pattern, ids: dict[str, int], ordinary: Callable[[str], list[int]]) -> list[int]:
    """Encode the stretches between special strings, and those strings by their ids."""
    out, at = [], 0
    for found in specials.finditer(text):
        out += ordinary(text[at : found.start()])
        out.append(ids[found[0]])
        at = found.end()
    return out + ordinary(text[at:])


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of ``path``, built once in each process."""
    return Encoder(path)


class WordCache:
    """Encodes whole texts by looking up their words; unseen words go to ``encode_words`` together.

    The cache starts afresh after ``limit`` distinct words, so its memory is bounded.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]], ids: np.ndarray, keep_spaces: bool, limit: int = CACHED_WORDS):
        self.encode_words, self.code_ids, self.keep_spaces, self.limit = encode_words, ids, keep_spaces, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.lengths, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.open = np.zeros(0, np.uint32), np.zeros(0, bool)

    def words(self, texts: pa.Array) -> pa.Array:
        """A list of cache keys for each text.

        With spaces kept, a key stands for a space and the word after it.  A key that starts
        with a line break stands for itself, and one that starts with NUL for what follows it.
        """
        if not self.keep_spaces:
            return pc.ascii_split_whitespace(texts)
        marked = pc.binary_join_element_wise("\0", pc.replace_substring(texts, "\n", " \n"), "")
        return pc.split_pattern(marked, " ")

    def written(self, key: str) -> str:
        """The stretch of text that ``key`` stands for."""
        if not self.keep_spaces or key[:1] == "\n":
            return key
        return key[1:] if key[:1] == "\0" else " " + key

    def learn(self, keys: list[str]) -> None:
        new = [k for k in keys if k not in self.rows]
        if not new:
            return
        texts = [self.written(k) for k in new]
        found = self.encode_words(texts)
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        codes = np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, self.code_ids[codes]])
        if self.keep_spaces:
            self.open = np.concatenate([self.open, np.fromiter((t[-1:] in SPACE_SET for t in texts), bool, len(texts))])

    def looked_up(self, split: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache rows of all keys in ``split``, and how many each text has."""
        coded = split.flatten().dictionary_encode()
        keys = coded.dictionary.to_pylist()
        self.learn(keys)
        rows = np.fromiter(map(self.rows.__getitem__, keys), np.int64, len(keys))
        return rows[coded.indices.to_numpy()], pc.list_value_length(split).to_numpy().astype(np.int64)

    def rows_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.rows) > self.limit:
            self.clear()
        rows, counts = self.looked_up(self.words(texts))
        if not self.keep_spaces:
            return rows, counts
        # White space that runs on past a key is one run, and NUL marks keys: such texts are cut by their runs.
        ends = np.cumsum(counts)
        runs_on = self.open[rows]
        runs_on[ends - 1] = False
        bad = np.zeros(len(texts), bool)
        bad[np.searchsorted(ends, np.flatnonzero(runs_on), side="right")] = True
        bad |= pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False)
        if not bad.any():
            return rows, counts
        again = [["\0" + c for c in CHUNK.findall(t)] for t in texts.filter(pa.array(bad)).to_pylist()]
        new_rows, new_counts = self.looked_up(pa.array(again, pa.list_(pa.string())))
        pieces, new = np.split(rows, ends[:-1]), iter(np.split(new_rows, np.cumsum(new_counts)[:-1]))
        pieces = [next(new) if b else piece for b, piece in zip(bad, pieces)]
        return np.concatenate(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (strings without nulls) in one array, and the number of ids of each text."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        rows, counts = self.rows_of(texts)
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self.starts[rows] - (ends - lengths), lengths) + np.arange(total)
        of_words = np.concatenate([[0], ends])
        edges = of_words[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[at], np.diff(edges)


@lru_cache(maxsize=4)
def word_cache(path: str) -> WordCache:
    """The word cache of the vocabulary file ``path``, kept by each worker process."""
    engine = encoder(path)
    return WordCache(lambda words: list(map(engine.codes, words)), engine.ids, keep_spaces=not engine.word_ends)
