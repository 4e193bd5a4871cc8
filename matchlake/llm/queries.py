"""The corpus operators applied to the stored tables of one folder.

Each function takes (spark, data_dir) and reads a whole table of that folder.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import packing as packing_operators
from matchlake.llm.graph_search import nearest_by_graph
from matchlake.llm.long_repeats import remove_long_repeats
from matchlake.llm.repetition import repetition_report
from matchlake.llm.shards import stratified_shards
from matchlake.llm.simhash import near_duplicates
from matchlake.llm.storage import store
from matchlake.llm.token_counts import count_tokens
from matchlake.llm.token_files import read_token_files, write_token_files
from matchlake.llm.trie_bpe import encode_and_decode
from matchlake.llm.url_filter import filter_urls
from matchlake.llm.vector_search import exact_top_k
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
SHARDS = 40
NEIGHBOURS = 5
REPEAT_BYTES = 100
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept."""
    return repetition_report(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(WORD_TOKENIZER), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth embedding, by integer inner product."""
    table = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")
    vectors = table.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole)
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, NEIGHBOURS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; all shards hold the same mixture of sources."""
    dealt = stratified_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_documents(documents: DataFrame) -> DataFrame:
    """The place of every piece of ``documents`` in training sequences of fixed length."""
    pieces = packing_operators.token_pieces(documents, tokenizer_path(BYTE_TOKENIZER), end_id=0, size=SEQUENCE_TOKENS)
    pieces = store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing_operators.pack(pieces, SEQUENCE_TOKENS, keys=["doc_id", "piece"])


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left once passages found earlier in the corpus are removed."""
    cleaned = remove_long_repeats(read_table(spark, data_dir, "documents"), REPEAT_BYTES)
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def finite_vectors(table: DataFrame) -> DataFrame:
    """Rows whose embedding is there and holds finite numbers only."""
    return table.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def whole_numbers(scale: int) -> Column:
    """The embedding in whole steps of 1 / ``scale``."""
    return F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector")


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth embedding by cosine, found through neighbour graphs."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_by_graph(table.where("vec_id % 50 = 0"), table, NEIGHBOURS)
