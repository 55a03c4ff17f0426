"""Check each corpus query against a pure Python reference on a full sample dataset."""

import hashlib
import math
import statistics
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from pricetide.llm import queries
from tests.llm import brute_force
from tests.support.rows import collect_sorted, read_table


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table(data_dir, "documents")
        )
    )


def test_document_shards(spark, data_dir, texts):
    rows = queries.document_shards(spark, data_dir).orderBy("doc_id").collect()
    contents = [(doc_id, text.encode()) for doc_id, text in texts.items()]
    assert [row[:3] for row in rows] == [
        (doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in contents
    ]
    shard_sizes = Counter(row.shard for row in rows)
    assert {(r.shard, r.slot) for r in rows} == {
        (s, n) for s in range(8) for n in range(shard_sizes[s])
    }
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_document_licenses(spark, data_dir, texts):
    rows = queries.document_licenses(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        assert ("mit" in row.base_labels.split(",")) == (
            "MIT License" in texts[row.doc_id]
        )
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        assert (row.n_base == 0) == (row.first_word is None) and 0 <= row.score <= 1


def test_repeated_passage_removal(spark, data_dir, texts):
    deduplicated_words = brute_force.remove_duplicate_windows(list(texts.values()), 35)
    word_counts = [len(brute_force.split_words(text)) for text in texts.values()]
    assert collect_sorted(queries.repeated_passage_removal(spark, data_dir)) == [
        (doc_id, count, count - len(words), sha256(" ".join(words)))
        for doc_id, count, words in zip(texts, word_counts, deduplicated_words)
    ]


def test_document_token_digests(spark, data_dir, texts):
    encoded = map(brute_force.byte_encoding().encode_ordinary, texts.values())
    assert collect_sorted(queries.document_token_digests(spark, data_dir)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in zip(texts, encoded)
    ]


def test_nearest_embeddings_and_embedding_duplicates(spark, data_dir):
    rows = [
        (r["vec_id"], r["embedding"], r["label"])
        for r in read_table(data_dir, "embeddings")
    ]
    corpus = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector, _ in rows
    ]
    expected = brute_force.top_k(
        {vec_id: v for vec_id, v in corpus if vec_id % 100 == 0}, corpus, 10
    )
    assert collect_sorted(queries.nearest_embeddings(spark, data_dir)) == expected
    actual = collect_sorted(queries.embedding_duplicates(spark, data_dir))
    assert {row[0]: row[1:3] for row in actual} == brute_force.cosine_links(rows, 0.98)


def test_near_copy_groups(spark, data_dir, texts):
    shingles = {
        doc_id: brute_force.build_shingles(text, 3) for doc_id, text in texts.items()
    }
    expected = brute_force.jaccard_components(shingles, Fraction(9, 10))
    actual = collect_sorted(queries.near_copy_groups(spark, data_dir))
    assert actual == [
        (doc_id, len(shingles[doc_id]), expected[doc_id]) for doc_id in texts
    ]


def test_document_quality_on_held_out_labels(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(data_dir, "labels")}
    rows = queries.document_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    trusted_ids = {
        doc_id
        for (doc_id,) in collect_sorted(queries.trusted_documents(spark, data_dir))
    }
    assert not trusted_ids & {row.doc_id for row in rows if row.held_out}
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert statistics.mean(prediction == label for prediction in predictions) > 0.95


def test_sequence_layout(spark, data_dir, texts):
    rows = queries.sequence_layout(spark, data_dir).collect()
    token_ids = {
        doc_id: np.array(brute_force.encode_document(text), "<u4")
        for doc_id, text in texts.items()
    }
    assert all(
        r.ids_crc32 == zlib.crc32(token_ids[r.doc_id][r.start :][: r.length])
        for r in rows
    )
    assert max(row.offset + row.length for row in rows) <= 2048
    capacity = 2048 * len({row.sequence_id for row in rows})
    assert (
        sum(row.length for row in rows)
        == sum(map(len, token_ids.values()))
        > 0.98 * capacity
    )
