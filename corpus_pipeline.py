"""Convert raw documents to token ids: filter by quality, deduplicate, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from hailgrid.llm import exact_dedup, mixing, quality, queries, simhash
from hailgrid.session import configure, stored

# Limit sampling to one epoch so that mixing does not reintroduce duplicates.
MIXTURE = mixing.Mixture(queries.MIXTURE_WEIGHTS, share=0.8, max_epochs=1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`.

    Null text is treated as empty, and duplicate rows get the same prediction. If there are no
    labels, all rows are kept.
    """
    configure(spark)
    return quality.filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id.

    Null and empty texts are treated as equal. Identical rows are reduced to one.
    """
    configure(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates.

    Null and blank texts form one cluster. Identical rows are reduced to one.
    """
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as close to the target weights as the sources allow.

    A null language or source gets the default weight. Rows with no words or no id are dropped.
    """
    configure(spark)
    return mixing.select_sampled_documents(
        docs, mixing.draw(queries.with_domain(docs), MIXTURE)
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` and the SHA-256 of the decoded text. Null text has no tokens."""
    configure(spark)
    codec = queries.load_byte_pair_codec()
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each as Parquet in shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
