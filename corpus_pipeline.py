"""Pipeline from raw documents to training sequences: quality filtering, deduplication, packing."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricetide.llm import packing
from pricetide.llm.batches import wrap_input_row
from pricetide.llm.corpus import read_table
from pricetide.llm.jaccard_join import JaccardJoin
from pricetide.llm.quality import QualityClassifier
from pricetide.llm.queries import (
    MIN_REPEAT_WORDS,
    SEQUENCE_TOKENS,
    build_training_pieces,
    trusted_documents,
)
from pricetide.llm.substring_dedup import remove_duplicate_substrings
from pricetide.sources.scratch import measured


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as similar to the trusted set. Drop null or wordless texts."""
    return QualityClassifier.fit(docs, trusted_documents(spark, sf_dir)).keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate rows are
    kept once. Rows with a null id or no words belong to no cluster and are always kept.
    """
    return JaccardJoin(shingle_words=5, threshold=Fraction(4, 5)).keep_one_per_group(
        docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicate substrings and drop documents left empty as a result.

    ``n_chars`` is recomputed for shortened texts. Rows without duplicate substrings, including
    those with null text, are unchanged.
    """
    wrapped_df = wrap_input_row(docs, [], doc_id=col("doc_id"), text=col("text"))
    deduped_df = remove_duplicate_substrings(wrapped_df, MIN_REPEAT_WORDS).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, sequence and offset in that sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-document id.
    """
    pieces = build_training_pieces(docs)
    return packing.join_token_ids(
        packing.pack_pieces(packing.to_piece_metadata(pieces), SEQUENCE_TOKENS), pieces
    )


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing the output of each stage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = measured(stage(spark, df, sf_dir))
    return df
