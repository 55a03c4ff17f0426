"""Link texts at edit distance 1 without pairwise comparison.

Two distinct texts are one edit apart if and only if deleting a character from one gives the other,
or deleting the character at the same position from both gives the same text. Each text is indexed
by itself and by each of its deletions, and texts with matching signatures are linked to one hub.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    left,
    length,
    lit,
    overlay,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

# Deletions are generated within blocks of this many characters. The prefix and suffix around a
# block are hashed once per block, which keeps long texts cheap to process.
BLOCK_SIZE = 64


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` linking the distinct texts ``(node, text)`` that are one edit apart.

    The edges give the same connected components as all pairs at edit distance 1, but their number
    is linear in the total text length. Texts that share a signature differ from it by at most one
    character, so alphabet size and text length bound each window, regardless of input size.
    """
    signatures = _build_deletion_signatures(texts)
    signature_window = Window.partitionBy("digest_1", "digest_2")
    position_window = Window.partitionBy("digest_1", "digest_2", "place")
    original_node = F.min(when(col("place") == 0, col("node"))).over(signature_window)
    hub = coalesce(original_node, F.min("node").over(position_window))
    return (
        signatures.select(col("node").alias("a"), hub.alias("b"))
        .where("a != b")
        .distinct()
    )


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Compute a 128-bit digest for every single-character deletion of each text.

    ``place`` is the deleted position within a block, or 0 for the original text. A deletion shifts
    in the next block's first character, so block boundaries align with a matching shorter text.
    """
    start, position = col("start"), col("place")

    def hash_context(block_length: int) -> Column:
        prefix = left("text", start)
        suffix = substr("text", start + block_length + 1)
        return array(*(xxhash64(lit(salt), start, prefix, suffix) for salt in (1, 2)))

    block_starts = sequence(lit(0), length("text"), lit(BLOCK_SIZE))
    blocks = texts.withColumn("start", explode(block_starts)).select(
        "node",
        substring("text", start + 1, BLOCK_SIZE + 1).alias("block"),
        hash_context(BLOCK_SIZE).alias("around_whole"),
        hash_context(BLOCK_SIZE + 1).alias("around_deletion"),
    )
    variants = blocks.withColumn("place", explode(sequence(lit(0), length("block"))))
    is_original = position == 0
    context_hashes = when(is_original, col("around_whole")).otherwise(
        col("around_deletion")
    )
    shortened = overlay("block", lit(""), position, 1)
    block_variant = when(is_original, substring("block", 1, BLOCK_SIZE)).otherwise(
        shortened
    )
    return variants.select(
        "node",
        "place",
        xxhash64(context_hashes[0], block_variant).alias("digest_1"),
        xxhash64(context_hashes[1], block_variant).alias("digest_2"),
    )
