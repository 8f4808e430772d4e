"""Queries that apply each corpus operator to a full table in a data directory."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    decontamination,
    jaccard,
    language,
    lines,
    neighbours,
    repeats,
    sharding,
    site_templates,
    spans,
)
from touchline.llm.bpe import Tokenizer
from touchline.llm.corpus import read

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, excluding the `held_out` third from training."""
    documents = read(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    dictionaries = language.train_dictionaries(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(texts, dictionaries).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.similarity_join(read(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether and where each document overlaps a benchmark item."""
    documents, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each with an id divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)

    # Use a single UDF, since each additional one would hold the batches in its own process.
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in tokenizer.encode_batches(batches):
            yield pa.array(map(_digests, token_ids, tokenizer.decode_lists(token_ids)))

    documents = read(spark, data_dir, "documents")
    return documents.select("doc_id", compute_digests("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _digests(ids: pa.ListScalar, decoded: pa.StringScalar) -> dict:
    return {
        "n_tokens": len(ids),
        "ids_sha256": hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest(),
        "decoded_sha256": hashlib.sha256(decoded.as_buffer()).hexdigest(),
    }


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = site_templates.extract_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remainder."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier one."""
    return lines.remove_common_blocks(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a uniform shuffle into 40 shards of equal row count."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(documents, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
