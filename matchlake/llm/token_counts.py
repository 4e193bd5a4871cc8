"""Token counts of texts, encoded in batches of even size."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.arrow_text import map_batches, raw_texts, slices
from matchlake.llm.bpe import SPACES, encoder

PIECE_CHARS = 1 << 16
BATCH_BYTES = 1 << 20
# No token spans the gap between a visible character and the white space after it.
SAFE_CUT = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut ``text`` about every ``size`` characters where no token can span the cut.

    A stretch without such a place stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def count_tokens(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_bytes and n_tokens of its text.

    ``tokenizer`` is the path of a byte-level vocabulary file.  Only the counts leave
    the Python workers.  A null text counts as empty: no bytes, no tokens.  Repeated
    rows give repeated counts, null ids stay null, and an empty table gives none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        engine = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text_col, BATCH_BYTES):
                texts = raw_texts(part, text_col)
                pieces = [(row, piece) for row, text in enumerate(texts) for piece in safe_pieces(text.decode())]
                lengths = [len(engine.codes(piece)) for _, piece in pieces]
                tokens = np.zeros(len(texts), np.int64)
                np.add.at(tokens, [row for row, _ in pieces], lengths)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pa.array(map(len, texts), pa.int64()), pa.array(tokens)],
                    names=[id_col, "n_bytes", "n_tokens"],
                )

    rows = df.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return map_batches(rows, count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")
