"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Encoding explodes each word into (position, token) rows. A recursive query joins adjacent tokens to
the merge table and merges the word's leftmost lowest-rank pair until no merges remain. Decoding
joins ids to their bytes and concatenates them with an ordered aggregate. Neither needs a shuffle.
"""

import base64
import heapq
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from pricetide.llm.arrays import (
    counts_to_offsets,
    counts_to_group_indices,
    to_ragged_array,
    concat_ranges,
)
from pricetide.llm.batches import Columns, map_values
from pricetide.llm.word_cache import TokenIds, WordCache

# Pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The query is quadratic in a word's byte length, so longer words use an equivalent heap-based merge.
MAX_SQL_WORD_LENGTH = 128
_WORDS_PER_QUERY = 30_000

# Each row is the token spanning bytes [pos, stop) of a word. `best` bit-packs a pair's rank, start
# and middle. A merge drops the pair's left row, extends its right row, and updates `next_token` on
# the preceding row.
MERGE_PAIRS_SQL = """
WITH RECURSIVE step(word, pos, stop, token, next_token, settled) AS (
    SELECT word, pos, pos + 1, token, next_token, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN pos = middle THEN start ELSE pos END,
           stop,
           CASE WHEN pos = middle THEN merged ELSE token END,
           CASE WHEN stop = start THEN merged ELSE next_token END,
           merged IS NULL
    FROM step LEFT JOIN (
        SELECT word, (best >> 16)::INT AS merged, (best >> 8 & 255)::INT AS start,
               (best & 255)::INT AS middle
        FROM (
            SELECT word, min(rank::BIGINT * 65536 + pos * 256 + stop) AS best
            FROM step JOIN merges ON left_token = token AND right_token = next_token
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND pos IS DISTINCT FROM start
)
SELECT word, token FROM step WHERE settled ORDER BY word, pos
"""
DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS content
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY text HAVING count(hex) = count(*)
"""


@dataclass(frozen=True)
class ByteBpe:
    """BPE tokenizer for a ``.tiktoken`` vocabulary: one base64 token and its rank per line."""

    rank_file: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        return cls(Path(path).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids. Null is treated as empty, and special tokens as plain text."""
        return map_values(
            text, lambda texts: _get_codec(self).encode(texts), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to bytes, not necessarily UTF-8. Return null for null input or unknown ids."""
        return map_values(
            ids, lambda id_lists: _get_codec(self).decode(id_lists), "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = _get_codec(self).encode(texts)
            return {"ids": ids, "decoded": _get_codec(self).decode(ids)}

        return map_values(text, encode_and_decode, "ids array<int>, decoded binary")


class _Codec:
    """In-process DuckDB database with the vocabulary tables, cached for a Python worker's lifetime."""

    def __init__(self, bpe: ByteBpe):
        lines = map(bytes.split, filter(None, bpe.rank_file.splitlines()))
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.byte_tokens = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.cache = WordCache(self._tokenize)
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        hex_tokens = [token.hex() for token in self.ranks]
        self._store(
            "vocabulary",
            token=pa.array(self.ranks.values(), pa.int32()),
            hex=hex_tokens,
        )
        merges = [
            (self.ranks[token[:split_pos]], self.ranks[token[split_pos:]], rank)
            for token, rank in self.ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in self.ranks and token[split_pos:] in self.ranks
        ]
        left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T
        self._store("merges", left_token=left, right_token=right, rank=rank)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.cache.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(ids)
        counts = lengths.fill_null(0).to_numpy()
        text_ids = counts_to_group_indices(counts).astype(np.int32)
        pos = concat_ranges(0, counts).astype(np.int32)
        decoded = self._query(
            DECODE_TOKENS_SQL, "tokens", text=text_ids, pos=pos, token=ids.flatten()
        )
        row_indices = pc.index_in(np.arange(len(ids), dtype=np.int32), decoded["text"])
        content = (
            decoded["content"].combine_chunks().cast(pa.binary()).take(row_indices)
        )
        return pc.if_else(pc.equal(lengths, 0), b"", content)

    def _tokenize(self, segments: pa.Array) -> TokenIds:
        """Split segments into words and encode them. As in tiktoken, vocabulary words skip merging."""
        segment_words = [
            self.split(raw.decode(errors="replace")) for raw in segments.to_numpy(False)
        ]
        words = [word.encode() for words in segment_words for word in words]
        resolved = {
            i: [self.ranks[word]] for i, word in enumerate(words) if word in self.ranks
        }
        word_bytes, offsets = to_ragged_array(
            pa.array(words, pa.large_binary()), np.uint8
        )
        for i in np.flatnonzero(np.diff(offsets) > MAX_SQL_WORD_LENGTH).tolist():
            resolved.setdefault(i, _merge_pairs_with_heap(words[i], self.ranks))
        pairs = [(i, token) for i, tokens in resolved.items() for token in tokens]
        chunks = [np.array(pairs, np.int32).reshape(-1, 2).T]

        pending_ids = np.delete(np.arange(len(words), dtype=np.int32), list(resolved))
        for start in range(0, len(pending_ids), _WORDS_PER_QUERY):
            chunks.append(
                self._contract(
                    pending_ids[start:][:_WORDS_PER_QUERY], word_bytes, offsets
                )
            )
        word_ids, token_ids = np.concatenate(chunks, axis=1)
        order = np.argsort(word_ids, kind="stable")
        return token_ids[order], np.searchsorted(
            word_ids[order], counts_to_offsets(list(map(len, segment_words)))
        )

    def _contract(
        self, word_ids: np.ndarray, word_bytes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        sizes = np.diff(offsets)[word_ids]
        token_ids = self.byte_tokens[
            word_bytes[concat_ranges(offsets[word_ids], sizes)]
        ]
        pos = concat_ranges(0, sizes).astype(np.int32)
        merged = self._query(
            MERGE_PAIRS_SQL,
            "letters",
            word=np.repeat(word_ids, sizes),
            pos=pos,
            token=token_ids,
            next_token=np.roll(np.where(pos > 0, token_ids, -1), -1),
        )
        return np.stack([column.to_numpy() for column in merged.columns])

    def _store(self, table: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {table} AS FROM given")

    def _query(self, sql: str, table: str, **columns) -> pa.Table:
        self.db.register(table, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(table)


@lru_cache(maxsize=1)
def _get_codec(bpe: ByteBpe) -> _Codec:
    return _Codec(bpe)


def _merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a long word using a heap. Tokens are keyed by start offset, pairs by start and stop."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_pair(middle: int) -> None:
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for middle in range(1, len(word)):
        push_pair(middle)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = stop_by_start.get(start)
        if stop_by_start.get(middle) == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
