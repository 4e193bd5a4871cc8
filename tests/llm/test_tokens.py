"""Token operators against the tokenizers library, and exact round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm import simple8b
from matchlake.llm.packing import Packing, pack, token_pieces
from matchlake.llm.token_counts import count_tokens, safe_pieces
from matchlake.llm.token_files import read_token_files, write_token_files
from matchlake.llm.trie_bpe import encode_and_decode


def library_ids(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(documents, texts, byte_tokenizer):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, byte_tokenizer).collect()}
    wanted = library_ids(byte_tokenizer, texts)
    assert got == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(texts, wanted))}


def test_cuts_fall_between_tokens(texts, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    for text in filter(None, texts[:40]):
        pieces = safe_pieces(text, 30)
        assert "".join(pieces) == text
        assert [i for p in pieces for i in tokenizer.encode(p).ids] == tokenizer.encode(text).ids


def test_trie_encoding_and_decoding_equal_the_library(documents, texts, word_tokenizer):
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_and_decode(documents, word_tokenizer).collect()}
    tokenizer = Tokenizer.from_file(word_tokenizer)
    for i, ids in enumerate(library_ids(word_tokenizer, texts)):
        assert got[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_token_files_round_trip(spark, documents, texts, word_tokenizer, scratch):
    repeated = documents.union(documents.where("doc_id = 3")).union(documents.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("bigint")))
    write_token_files(repeated, f"{scratch}/files", word_tokenizer, end_id=1)
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted([-1, 3, *range(len(texts))])
    wanted = library_ids(word_tokenizer, texts)
    at = 0
    for row in rows:
        mine = np.frombuffer(row.ids, "<u4").tolist()
        assert mine == wanted[5 if row.doc_id is None else row.doc_id] + [1]
        assert (row.start, row.n_tokens) == (at, len(mine))
        at += len(mine)


@pytest.mark.parametrize("n", [0, 1, 60, 1024, 1025, 5000])
@pytest.mark.parametrize("largest", [1, 50_000, 2**33, 2**64 - 1])
def test_simple8b_round_trip(n, largest):
    values = np.random.default_rng(n).integers(0, largest, n, dtype=np.uint64, endpoint=True)
    values[n // 3 : n // 2] = 0
    assert (simple8b.decode(*simple8b.encode(values), n) == values).all()


def test_packed_sequences_hold_every_token_once(documents, texts, byte_tokenizer):
    size = 64
    pieces = token_pieces(documents, byte_tokenizer, end_id=0, size=size).checkpoint()
    rows = pack(pieces, size, ["doc_id", "piece"]).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, ids in enumerate(library_ids(byte_tokenizer, texts)):
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids + [0]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == size for r in own[1:])
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= size
    assert len(by_sequence) <= sum(r.length for r in rows) / size * 1.03 + 1


def test_packing_is_as_good_as_the_best_on_tiny_cases():
    def fewest(items: list[int], size: int) -> int:
        """The fewest sequences, by trying every place for each item."""
        best = [len(items)]

        def place(k: int, rooms: list[int]) -> None:
            if len(rooms) >= best[0]:
                return
            if k == len(items):
                best[0] = len(rooms)
                return
            for i in {room: i for i, room in enumerate(rooms) if room >= items[k]}.values():
                place(k + 1, [*rooms[:i], rooms[i] - items[k], *rooms[i + 1 :]])
            place(k + 1, [*rooms, size - items[k]])

        place(0, [])
        return best[0]

    pick = np.random.default_rng(3)
    more = 0
    for _ in range(150):
        items = sorted(pick.integers(1, 13, 8).tolist(), reverse=True)
        counts = {length: items.count(length) for length in items}
        best = fewest(items, 12)
        # Fixed sets never cost a sequence; best fit may rarely cost one.
        packing = Packing(counts, 12)
        assert best <= packing.sequences <= best + 1
        more += packing.sequences - best
    assert more <= 8


def test_empty_tables(spark, nothing, byte_tokenizer, word_tokenizer, scratch):
    assert count_tokens(nothing, byte_tokenizer).count() == 0
    assert encode_and_decode(nothing, word_tokenizer).count() == 0
    write_token_files(nothing, f"{scratch}/none", word_tokenizer, end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert pack(token_pieces(nothing, byte_tokenizer, 0, 8), 8, ["doc_id", "piece"]).count() == 0
