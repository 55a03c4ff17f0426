"""Pack tokenized documents into training sequences with little padding and few splits."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from pricetide.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_group_indices,
    concat_ranges,
)
from pricetide.llm.batches import Columns, wrap_input_row, map_texts
from pricetide.llm.cutting_stock import solve_cutting_stock
from pricetide.llm.numbering import with_shuffled_row_number
from pricetide.llm.word_cache import TokenIds, WordCache
from pricetide.sources.scratch import measured, create_small_dataframe

# Maximum number of length buckets. Bounds the size of the linear program and its solution.
SIZE_CLASSES = 256

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = (
    "size int, first_rank bigint, times bigint, each int, first_sequence bigint"
)
_WORDS_PER_CALL = 2000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result every ``max_tokens`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, encoded as
    little-endian 32-bit integers. Null or empty text produces only ``end_id``. Every row is
    processed regardless of its ``doc_id``.

    ``tokenizer_file`` must be in the ``tokenizers`` library format. Its tokens must not span
    whitespace or join a letter to a following period or comma, which holds for BPE with standard
    pre-tokenization.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_word_encoder(tokenizer_json).encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // max_tokens)
        doc_idx = counts_to_group_indices(n_pieces)
        start = concat_ranges(0, n_pieces) * max_tokens
        length = np.minimum(max_tokens, doc_tokens[doc_idx] - start)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id).astype("<u4"),
                counts_to_offsets(length),
            ),
        }

    return map_texts(
        docs.select(col("doc_id").cast("bigint"), "text"),
        tokenize_batch,
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int, key_cols: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Spark counts pieces by ``length``, rounded up into at most ``SIZE_CLASSES`` buckets. Column
    generation turns that histogram into packing patterns, and each pattern is assigned a rank
    range in each bucket it uses. There are at most ``SIZE_CLASSES`` basic patterns, and first-fit
    adds fewer than twice that for the rounding remainder, so the broadcast plan is always small.

    Sequence IDs and offsets are contiguous from 0. Duplicate pieces are all packed. Raises
    ``ValueError`` if a length is null or outside 1 to ``max_tokens``. Rows are materialized once
    and shuffled twice, so drop wide columns and join them back later, as ``join_token_ids`` does.
    """
    bucket_width = max_tokens // max(
        n for n in range(1, SIZE_CLASSES + 1) if max_tokens % n == 0
    )
    length = col("length")
    size = when(length.between(1, max_tokens), ceil(length / bucket_width).cast("int"))
    bucketed_df = measured(
        wrap_input_row(
            pieces,
            ["sequence_id", "offset"],
            size=size,
            identity=struct(*key_cols, length),
        )
    )
    demand = dict(bucketed_df.groupBy("size").count().collect())
    if None in demand:
        raise ValueError(f"{demand[None]} pieces have no length from 1 to {max_tokens}")
    plan = solve_cutting_stock(demand, max_tokens // bucket_width)
    slots_df = create_small_dataframe(pieces.sparkSession, _SLOTS_SCHEMA, _slots(plan))

    end_offset = F.sum("row.length").over(
        Window.partitionBy("sequence_id").orderBy("size", "rank")
    )
    return (
        with_shuffled_row_number(bucketed_df, "size", ["identity"], "rank")
        .join(broadcast(slots_df), "size")
        .where("rank >= first_rank AND rank < first_rank + times * each")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV each")
        )
        .select(
            "row.*", "sequence_id", (end_offset - col("row.length")).alias("offset")
        )
    )


def join_token_ids(layout_df: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join ``ids`` back onto packed ``to_piece_metadata(pieces)`` rows, shuffling the IDs once."""
    join_key = struct("doc_id", "start", "length", "ids_crc32").alias("piece")
    token_ids_df = pieces.withColumn("ids_crc32", crc32("ids")).select(join_key, "ids")
    return (
        layout_df.select("*", join_key)
        .join(token_ids_df.dropDuplicates(["piece"]), "piece")
        .select(*layout_df.columns, "ids")
    )


def to_piece_metadata(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token IDs with a checksum, since ``pack_pieces`` does not need them."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens")


def build_sequences(packed_df: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and its pieces' start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * max_tokens, lit(pad_id.to_bytes(4, "little")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id", padded.alias("ids"), col("parts.offset").alias("offsets")
        )
    )


def _slots(plan: dict[tuple[int, ...], int]) -> Iterator[dict]:
    """Yield one rank range per pattern and size class.

    Starting at ``first_rank``, ``times`` sequences are assigned ``each`` pieces per sequence.
    """
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in plan.items():
        for size, pieces_per_sequence in Counter(pattern).items():
            yield {
                "size": size,
                "first_rank": next_rank[size],
                "times": n_sequences,
                "each": pieces_per_sequence,
                "first_sequence": first_sequence,
            }
            next_rank[size] += n_sequences * pieces_per_sequence
        first_sequence += n_sequences


@lru_cache(maxsize=1)
def _get_word_encoder(tokenizer_json: str) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(uncached_words: pa.Array) -> TokenIds:
        words = [raw.decode(errors="replace") for raw in uncached_words.to_numpy(False)]
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        return np.array(ids, np.int32), counts_to_offsets(np.concatenate(counts))

    return WordCache(tokenize)
