"""Quality rules on repetition inside a text: how much of it lies in repeated n-grams and lines.

Words are runs of characters other than ASCII white space.  Every stretch of text is
hashed from one prefix sum over a whole batch, and every n-gram from a second one over
the words, so all lengths are measured with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.arrow_text import map_batches, raw_texts, slices

BASE = np.uint64(0x9E3779B97F4A7C15)
UNDO = np.uint64(pow(int(BASE), -1, 2**64))
LETTERS = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits on a text; a text that breaks one is rejected.

    ``ngram_chars`` maps an n-gram length in words to the largest share of the word
    characters that may lie in n-grams found twice or more in the text.
    """

    min_words: int = 50
    repeated_words: float = 0.5
    window: int = 3
    line_chars: float = 0.3
    ngram_chars: dict[int, float] = field(default_factory=lambda: {5: 0.35, 7: 0.33, 10: 0.3})


class StretchHashes:
    """Hashes of stretches of one array of 64-bit values; equal stretches of any arrays hash alike."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:n])])
        self.undo = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, UNDO)]))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.undo[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def measure(texts: list[bytes], lengths: list[int]) -> dict[str, np.ndarray]:
    """Per text: word and symbol counts, repeated lines, and words and characters in repeated n-grams."""
    n = len(texts)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends_of_text = np.cumsum([len(t) + 1 for t in texts])
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    doc = np.searchsorted(ends_of_text, starts, side="right")
    hashes = StretchHashes(LETTERS[data])
    visible = np.concatenate([[0], np.cumsum(~space & ((data & 0xC0) != 0x80))])
    chars = visible[ends] - visible[starts]
    total = lambda of, values=None: np.bincount(of, values, n)[:n].astype(np.int64)
    out = {"n_words": total(doc), "word_chars": total(doc, chars)}
    symbols = np.flatnonzero(SYMBOL[data])
    out["n_symbols"] = total(np.searchsorted(ends_of_text, symbols, side="right"))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else breaks
    filled = visible[breaks] > visible[line_starts]
    line_starts, line_ends = line_starts[filled], breaks[filled]
    line_doc = np.searchsorted(ends_of_text, line_starts, side="right")
    keys = hashes.of(line_starts, line_ends) ^ mixed(line_doc.astype(np.uint64) + np.uint64(1))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    out["n_dup_lines"] = total(line_doc[later])
    out["dup_line_chars"] = total(line_doc[later], (visible[line_ends] - visible[line_starts])[later])

    words = StretchHashes(hashes.of(starts, ends))
    for length in lengths:
        at = np.arange(max(0, len(starts) - length + 1))
        at = at[doc[at] == doc[at + length - 1]]
        found = at[repeated(words.of(at, at + length) ^ mixed(doc[at].astype(np.uint64) + np.uint64(1)))]
        change = np.bincount(found, minlength=len(starts) + 1) - np.bincount(found + length, minlength=len(starts) + 1)
        covered = np.cumsum(change)[: len(starts)] > 0
        out[f"words_{length}"] = total(doc[covered])
        out[f"chars_{length}"] = total(doc[covered], chars[covered])
    return out


def judge(texts: list[bytes], rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The measures of ``texts`` with ``base_failed`` and ``kept``."""
    got = measure(texts, sorted({rules.window, *rules.ngram_chars}))
    got["n_repeat_words"] = got[f"words_{rules.window}"]
    got["base_failed"] = (got["n_words"] < rules.min_words) | (got["n_repeat_words"] > rules.repeated_words * got["n_words"])
    bad = got["base_failed"] | (got["dup_line_chars"] > rules.line_chars * got["word_chars"])
    for length, most in rules.ngram_chars.items():
        bad |= got[f"chars_{length}"] > most * got["word_chars"]
    return got | {"kept": ~bad}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")


def repetition_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per input row with its counts and verdict.

    Columns: ``id_col``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    dup_line_chars, ngram_chars (characters in repeated n-grams, by n-gram length),
    base_failed and kept.  A null or empty text has no words and fails; repeated rows
    are judged alike; an empty table gives no rows.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                got = judge(raw_texts(part, text_col), rules)
                lengths = sorted(rules.ngram_chars)
                table = np.stack([got[f"chars_{k}"] for k in lengths], axis=1) if lengths else np.zeros((part.num_rows, 0), np.int64)
                by_length = pa.MapArray.from_arrays(
                    np.arange(part.num_rows + 1, dtype=np.int32) * len(lengths),
                    pa.array(lengths * part.num_rows, pa.int32()),
                    pa.array(table.ravel(), pa.int64()),
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), *(pa.array(got[c]) for c in COUNTS), by_length, pa.array(got["base_failed"]), pa.array(got["kept"])],
                    names=[id_col, *COUNTS, "ngram_chars", "base_failed", "kept"],
                )

    rows = df.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return map_batches(rows, report, f"`{id_col}` {kind}, {counts}, ngram_chars map<int,bigint>, base_failed boolean, kept boolean")


def drop_repetitive(df: DataFrame, text_col: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``df`` whose text the rules keep, with all their columns, in one pass."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                kept = judge(raw_texts(part, text_col), rules)["kept"]
                yield part.filter(pa.array(kept))

    return map_batches(df, keep, df.schema)
