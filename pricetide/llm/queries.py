"""Queries that run each operator on a full corpus with production settings and summarise it."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    create_map,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from pricetide.llm import packing
from pricetide.llm.byte_bpe import ByteBpe
from pricetide.llm.corpus import read_table, resolve_vocabulary_path
from pricetide.llm.embedding_dedup import find_near_duplicate_vectors
from pricetide.llm.jaccard_join import JaccardJoin
from pricetide.llm.license_scan import COMMON_NOTICES, scan_licenses
from pricetide.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from pricetide.llm.sharding import ShardTree, assign_shards
from pricetide.llm.substring_dedup import remove_duplicate_substrings
from pricetide.llm.top_k import quantize_vector, top_k_search

MIN_REPEAT_WORDS = 35
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(docs, ShardTree.regular(n_shards))
    return sharded_df.withColumn(
        "grown_shard", ShardTree.regular(n_shards + 1).locate(col("doc_id"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, openness score and positions of common notices."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    label_by_phrase = create_map(
        *(lit(text) for pair in COMMON_NOTICES.items() for text in pair)
    )
    common_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COMMON_NOTICES)
    )
    labels = array_distinct(
        transform(common_findings["phrase"], lambda phrase: label_by_phrase[phrase])
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(common_findings).cast("bigint").alias("n_base"),
        array_min(common_findings["word"]).alias("first_word"),
        array_max(common_findings["word"]).alias("last_word"),
        array_join(sort_array(labels), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def document_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    bpe = ByteBpe.from_file(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip("text").alias("coded")
    )
    ids_string = array_join(col("coded.ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for every 100th vector ID."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(col("embedding"), 1024).alias("vector")
    )
    return top_k_search(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98) and duplicate group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.9 on three-word shingles)."""
    jaccard_join = JaccardJoin(shingle_words=3, threshold=Fraction(9, 10))
    return jaccard_join.groups(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and output digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = remove_duplicate_substrings(docs, MIN_REPEAT_WORDS)
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the third of the corpus held out for evaluation."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positively labelled IDs outside the holdout set. No other labels are used."""
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.where((col("quality") == 1) & ~is_held_out(col("doc_id"))).select(
        "doc_id"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(docs, trusted_documents(spark, data_dir))
    scored_df = docs.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        classifier.score("text").alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that each fit in a training sequence."""
    vocabulary_path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return packing.tokenize_into_pieces(
        docs, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence ID and offset of every document piece."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(packing.to_piece_metadata(pieces), SEQUENCE_TOKENS)
