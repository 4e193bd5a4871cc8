"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.arrow_text import map_batches, raw_texts, slices
from matchlake.llm.components import connected_components
from matchlake.llm.storage import store, temporary_tables

SEED = 42
GAP = re.compile(rb"[ \t-\r]")
# Texts above this size are read in runs.
RUN_BYTES = 4 << 20
LEAF = 64
ROWS_AT_ONCE = 1 << 18
# Different fingerprints of one shard key that one task compares.
CROWDED = 1 << 15


def word_runs(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """A long text in runs of whole words whose shingles, taken together, are those of the text."""
    held, at, whole = [], 0, True
    while at < len(text):
        gap = GAP.search(text, at + RUN_BYTES)
        end = gap.start() if gap else len(text)
        held += text[at:end].split()
        at = end
        if len(held) >= shingle_words:
            yield b" ".join(held)
            # The next run repeats the words that its first shingles start with.
            held, whole = held[len(held) - shingle_words + 1 :], False
    if whole:
        yield b" ".join(held)


def shingle_bits(texts: list[bytes], shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the number of its shingles and how many of their hashes set each of the 64 bits."""
    hashes, counts = [], []
    for text in texts:
        words = text.lower().split()
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        n = max(1, len(words) - shingle_words + 1) if words else 0
        starts = [0, *(ends[: n - 1] + 1).tolist()] if n else []
        stops = ends[shingle_words - 1 :].tolist() if len(words) >= shingle_words else [len(line)] * n
        hashes += [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)]
        counts.append(n)
    counts = np.array(counts, np.int64)
    ones = np.zeros((len(texts), 64), np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        values = np.array(hashes, np.uint64)
        begins = (np.cumsum(counts) - counts)[full]
        lanes = np.uint64(0x100000001)
        for bit in range(32):
            # Two counters of 32 bits in one sum: for this bit and for the one 32 places up.
            both = np.add.reduceat((values >> np.uint64(bit)) & lanes, begins)
            ones[full, bit], ones[full, bit + 32] = both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)
    return counts, ones


def fingerprint_of(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its shingles of lower-cased words, repeats included.

    Only bit counters are kept of a long text, so its length does not set the memory needed.
    """
    counts, ones = shingle_bits([t if len(t) <= RUN_BYTES else b"" for t in texts], shingle_words)
    for i, text in enumerate(texts):
        for run in word_runs(text, shingle_words) if len(text) > RUN_BYTES else ():
            found = shingle_bits([run], shingle_words)
            counts[i] += found[0][0]
            ones[i] += found[1][0]
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(df: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and its fingerprint as a signed 64-bit integer.

    Null, empty and blank texts have fingerprint zero; a text of fewer words than a shingle
    counts as one shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                found = fingerprint_of(raw_texts(part, text_col), shingle_words)
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(found.view(np.int64))], names=[id_col, "fingerprint"])

    rows = df.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"`{id_col}` {kind}, fingerprint bigint")


def tree_pairs(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``prints`` at most ``most`` bits apart, by a vantage-point tree.

    A node splits its fingerprints at the median distance to a vantage point.  By the
    triangle inequality, a partner lies across the split only if both are within ``most``
    of it, so each half is searched alone and the narrow ring around the split once more.
    """
    todo = [(np.arange(len(prints)), None, 0)]
    while todo:
        own, other, stuck = todo.pop()
        if not len(own) or other is not None and not len(other):
            continue
        if len(own) * len(own if other is None else other) <= LEAF * LEAF or stuck > 2:
            partners = own if other is None else other
            for at in range(0, len(own), max(1, ROWS_AT_ONCE // len(partners))):
                rows = own[at : at + max(1, ROWS_AT_ONCE // len(partners))]
                i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[partners]) <= most)
                keep = rows[i] != partners[j]
                yield rows[i][keep], partners[j][keep]
            continue
        vantage = prints[own[len(own) // 2]]
        near = np.bitwise_count(prints[own] ^ vantage).astype(np.int64)
        middle = int(np.median(near))
        if other is None:
            inside = near <= middle
            a, b = own[inside], own[~inside]
            slow = stuck + 1 if min(len(a), len(b)) < len(own) // 16 else 0
            todo += [(a, None, slow), (b, None, slow)]
            todo.append((own[inside & (near > middle - most)], own[~inside & (near <= middle + most)], 0))
        else:
            far = np.bitwise_count(prints[other] ^ vantage).astype(np.int64)
            before = len(own) * len(other)
            halves = [(own[near <= middle], other[far <= middle + most]), (own[near > middle], other[far > middle - most])]
            slow = stuck + 1 if sum(len(a) * len(b) for a, b in halves) > 0.8 * before else 0
            todo += [(a, b, slow) for a, b in halves]


def roots(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over ``pairs``."""
    root = np.arange(n)
    if not pairs:
        return root
    a, b = (np.concatenate(side) for side in zip(*pairs))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def linked(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: edges that join all fingerprints of one key that ``most`` bits link."""
    edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    sizes = np.diff(edges)
    pairs = []
    in_small = np.repeat(sizes <= LEAF, sizes)
    at = np.flatnonzero(in_small)
    for step in range(1, LEAF):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most]
        pairs.append((close, close + step))
    for start, size in zip(edges[:-1][sizes > LEAF], sizes[sizes > LEAF]):
        root, held, waiting = np.arange(size), [], 0
        for a, b in tree_pairs(prints[start : start + size], most):
            held.append((a, b))
            waiting += len(a)
            if waiting > ROWS_AT_ONCE:
                root, held, waiting = roots(size, [(np.arange(size), root), *held]), [], 0
        root = roots(size, [(np.arange(size), root), *held])
        pairs.append((np.arange(size) + start, root + start))
    root = roots(len(keys), pairs)
    moved = np.flatnonzero(root != np.arange(len(keys)))
    return prints[moved].view(np.int64), prints[root[moved]].view(np.int64)


def bands(column: str, most: int) -> list:
    """Shard keys of a fingerprint: two that differ in at most ``most`` bits share one.

    ``most`` differing bits leave one of ``most + 1`` bands equal, and one of as many
    bands of the remaining bits too.
    """
    n = most + 1
    cuts = [64 * i // n for i in range(n + 1)]
    keys = []
    for i in range(n):
        width = cuts[i + 1] - cuts[i]
        value = F.shiftrightunsigned(column, cuts[i]).bitwiseAND((1 << width) - 1)
        low = F.col(column).bitwiseAND((1 << cuts[i]) - 1)
        high = F.shiftrightunsigned(column, cuts[i + 1]) if cuts[i + 1] < 64 else F.lit(0).cast("bigint")
        rest = low.bitwiseOR(F.shiftleft(high, cuts[i]))
        size = 64 - width
        for j in range(n):
            start, stop = size * j // n, size * (j + 1) // n
            sub = F.shiftrightunsigned(rest, start).bitwiseAND((1 << (stop - start)) - 1)
            keys.append(F.shiftleft(F.shiftleft(value, stop - start).bitwiseOR(sub), 8).bitwiseOR(F.lit(i * n + j)))
    return keys


def bounded_shards(shards: DataFrame, most: int) -> DataFrame:
    """``shards`` (fingerprint, key) with crowded keys split, so that one task can take each key.

    Two fingerprints of a key that differ in at most ``most`` bits still share one.  A crowded
    key is cut by distance to one of its fingerprints, and the ring just outside the cut goes
    to both sides.  Where so many lie in the ring that cutting saves no work, the key is dealt
    into blocks, and each pair of blocks gets a key.
    """
    ready = []
    while True:
        vantage = F.min_by("fingerprint", F.xxhash64("key", "fingerprint")).alias("vantage")
        crowded = store(shards.groupBy("key").agg(F.count("*").alias("n"), vantage).where(F.col("n") > CROWDED), "crowded-keys")
        if crowded.isEmpty():
            break
        # There is at most one crowded key to CROWDED rows, so they can be broadcast.
        ready.append(shards.join(F.broadcast(crowded), "key", "left_anti").select("fingerprint", "key"))
        away = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage"))).alias("away")
        rows = shards.join(F.broadcast(crowded), "key").select("fingerprint", "key", "n", away)

        rings = rows.groupBy("key", "n", "away").agg(F.count("*").alias("here"))
        within = lambda more: F.sum("here").over(Window.partitionBy("key").orderBy("away").rangeBetween(Window.unboundedPreceding, more))
        sides = rings.select("key", "n", F.col("away").alias("cut"), within(most).alias("inner"), (F.col("n") - within(0)).alias("outer"))
        larger = F.greatest("inner", "outer")
        saves = (F.col("inner") + F.col("outer")) * larger.cast("double") < 0.9 * F.col("n") * F.col("n").cast("double")
        cuts = sides.groupBy("key").agg(F.min_by(F.struct("cut", saves.alias("saves")), F.struct(larger, "cut")).alias("best"))
        rows = store(rows.join(F.broadcast(cuts.select("key", "best.*")), "key"), "crowded-shards")

        blocks = F.ceil(2 * F.col("n") / CROWDED) + 1
        own = F.pmod(F.xxhash64("fingerprint"), blocks)
        pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
        ready.append(rows.where("not saves").select("fingerprint", F.explode(pairs).alias("key")))
        inner = F.when(F.col("away") <= F.col("cut") + most, F.xxhash64("key", F.lit(0)))
        outer = F.when(F.col("away") > F.col("cut"), F.xxhash64("key", F.lit(1)))
        shards = rows.where("saves").select("fingerprint", F.explode(F.array_compact(F.array(inner, outer))).alias("key"))
    for part in ready:
        shards = shards.union(part)
    return shards


def near_duplicates(df: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, fingerprint and component_id.

    Fingerprints at most ``max_bits`` (up to 7) bits apart are linked, and component_id is the
    smallest id that links reach.  Equal fingerprints are compared once, and each shard
    passes on a tree of links instead of all its pairs, so large groups of copies stay cheap.
    Shards with very many fingerprints are split, without losing a link.
    Rows with a null id are linked too, but never name a component unless all its ids are null.
    """
    rows = store(fingerprints(df, shingle_words, id_col, text_col), "fingerprints")
    first = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by key; the last key of a batch may go on in the next one.
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = linked(keys, prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if cut:
                yield found(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield found(keys, prints)

    shards = first.select("fingerprint", F.explode(F.array(*bands("fingerprint", max_bits))).alias("key"))
    shards = bounded_shards(shards, max_bits)
    edges = map_batches(shards.repartition("key").sortWithinPartitions("key"), links, "a bigint, b bigint")
    linked_prints = connected_components(edges).withColumnRenamed("node", "fingerprint")
    groups = first.join(linked_prints, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(ids, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with exactly one row of each group: one with the smallest id.

    Of different texts that share this id the one with the smallest hash stays, and a row
    with a null id stays only where its group has no other.  ``df`` is read three times, so
    it should be a stored table.
    """
    spark, text = df.sparkSession, F.col(f"`{text_col}`")
    # Rows that share id and text are copies of each other, whatever else they hold.
    place = F.struct(F.col(f"`{id_col}`").isNull().alias("missing"), F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("hash"), F.hash(text).alias("check"))
    with temporary_tables(spark):
        found = near_duplicates(df.select(place.alias("place"), text.alias("text")), shingle_words, max_bits, "place", "text")
        counted = found.groupBy("place").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
        copies = counted.select("place", (F.col("place") == F.col("first")).alias("stays"), "n").where("n > 1 or not stays")
        copies = store(copies, "copies", keep=True)
    rows = df.select(place.alias("place"), F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))
    single = rows.join(copies, "place", "left_anti")
    repeated = rows.join(copies.where("stays"), "place", "left_semi").dropDuplicates(["place"])
    return single.union(repeated).select("row.*")
