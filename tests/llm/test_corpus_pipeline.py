import numpy as np
import pytest

import corpus_pipeline
from pricetide.llm.corpus import read_table
from pricetide.sources.scratch import measured
from tests.llm.brute_force import encode_document, remove_duplicate_windows, split_words
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns
from tests.support import rows as table_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    source_rows = table_rows.read_table(small_dir, "documents")
    high_quality_ids = {
        row["doc_id"]
        for row in table_rows.read_table(small_dir, "labels")
        if row["quality"]
    }
    deduplicated_words = remove_duplicate_windows(
        [row["text"] for row in source_rows], 35
    )
    clean_rows = [
        row
        for row, words in zip(source_rows, deduplicated_words)
        if row["doc_id"] in high_quality_ids
        and len(words) == len(split_words(row["text"])) > 200
    ]
    # Inject synthetic test data: duplicates, a copied passage and garbled text.
    original, source_doc, target_doc, *unmodified = clean_rows
    passage = " ".join(split_words(source_doc["text"])[20:80])
    target_doc["text"] += f" {passage}"
    injected_texts = [
        original["text"],
        original["text"] + " and so on",
        "#@! " * 300,
        "",
        None,
    ]
    rows = [
        *source_rows,
        original,
        *({"doc_id": 9000 + n, "text": t} for n, t in enumerate(injected_texts)),
    ]
    docs_df = with_clashing_columns(
        table_rows.create_df(spark, DOCUMENTS_SCHEMA, rows), "n_words", "score"
    )

    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = measured(stage(spark, docs_df, small_dir))
        assert docs_df.dtypes == input_df.dtypes and preserves_clashing_columns(docs_df)
        results.append(table_rows.collect_sorted(docs_df, "doc_id", "text"))
    filtered, deduplicated, trimmed = map(dict, results)
    assert [doc_id for doc_id in filtered if doc_id >= 9000] == [9000, 9001]
    assert max(deduplicated) < 9000 and len(deduplicated) == len(results[1])
    assert all(trimmed[row["doc_id"]] == row["text"] for row in (original, *unmodified))
    assert all(
        len(split_words(row["text"])) - len(split_words(trimmed[row["doc_id"]])) == 60
        for row in (source_doc, target_doc)
    )
    assert docs_df.where("n_chars != length(text)").isEmpty()

    packed = (
        corpus_pipeline.pack_sequences(spark, docs_df, small_dir)
        .orderBy("start")
        .collect()
    )
    token_ids = {doc_id: [] for doc_id in trimmed}
    for segment in packed:
        token_ids[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: encode_document(text) for doc_id, text in trimmed.items()
    }


def test_empty_corpus_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
