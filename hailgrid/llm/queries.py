"""Queries that run the corpus operators on Parquet tables with production settings.

Each query takes a Spark session and a directory containing `documents`, `labels` and `embeddings`.
Tokenizer files are read from the directory set in the TOKENIZER_DIR environment variable. Results
that would be as large as the corpus are returned as digests.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from hailgrid.llm import (
    backoff_lm,
    exact_dedup,
    language_id,
    mixing,
    quality,
    simhash,
    token_counts,
    token_store,
    top_k,
)
from hailgrid.llm.bpe import BytePairCodec
from hailgrid.llm.rule_ensemble import RuleEnsemble
from hailgrid.session import configure, new_scratch_path
from hailgrid.sources.hadoop import get_size_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 512
END_ID = 0

# Sources by domain. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2"),
    "news": ("src3", "src4", "src5", "src6"),
    "forums": ("src7", "src8", "src9", "src10"),
}

# Target sampling weights, each relative to its siblings in the mixture tree.
MIXTURE_WEIGHTS = {
    "domain": {"web": 50, "news": 20, "forums": 15, "books": 15},
    "lang": {"en": 11, "de": 3, "fr": 3, "es": 3},
    "source": {"src0": 4},
}

# A table below this size may be a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 32 << 20


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by integer inner product."""
    vector = top_k.quantise("embedding", scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = language_id.fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = load_byte_pair_codec()
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return codec.decode(codec.encode(read_documents(spark, data_dir))).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_documents(spark, data_dir)
    counts = token_counts.count_tokens(docs, tokenizer_path(TOKENIZER_FILE))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture over at most two epochs, one row per document and epoch."""
    mixture = mixing.Mixture(MIXTURE_WEIGHTS, share=1.0, max_epochs=2)
    sampled = mixing.draw(with_domain(read_documents(spark, data_dir)), mixture)
    levels = (
        col("path")[depth].alias(name) for depth, name in enumerate(mixture.weights)
    )
    return sampled.select(
        "doc_id", *levels, "epoch", "n_tokens", "token_offset", "budget"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity using leave-one-out trigram counts."""
    return backoff_lm.score_documents(read_documents(spark, data_dir))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store and read back offsets, lengths and checksums."""

    @arrow_udf("bigint")
    def crc32(token_ids: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids
        ]
        return pa.array(checksums, pa.int64())

    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    store = token_store.write_token_store(
        docs, path, tokenizer_path(TOKENIZER_FILE), END_ID
    )
    return store.read().select(
        "doc_id",
        "start",
        size("token_ids").cast("bigint").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning to use all cores if it is small with few files."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= n_cores:
        return docs
    is_small = (
        get_size_bytes(spark, f"{data_dir}/documents.parquet") < _SMALL_TABLE_BYTES
    )
    return docs.repartition(n_cores) if is_small else docs


def with_domain(docs: DataFrame) -> DataFrame:
    cases = (
        when(col("source").isin(*s), domain) for domain, s in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", coalesce(*cases, lit("web")))


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality(docs, labels.filter(_assign_fold(5) != 0))


def load_byte_pair_codec() -> BytePairCodec:
    return BytePairCodec.from_rank_file(tokenizer_path(RANK_FILE))


def tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to one of `n_folds` folds by hashing its id."""
    return F.crc32(col("doc_id").cast("string")) % n_folds
