import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.arrays import counts_to_offsets
from pricetide.llm.byte_bpe import MAX_SQL_WORD_LENGTH, ByteBpe
from pricetide.llm.corpus import resolve_vocabulary_path
from pricetide.llm.word_cache import WordCache
from tests.llm.brute_force import byte_encoding
from tests.llm.corpora import make_documents, with_clashing_columns
from tests.support.rows import collect_sorted, create_df

TEXT_FRAGMENTS = [
    *"aAsé東1.,'!\0",
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\u00a0",
    "\u2003",
    "\u0301",
    "🙂",
]
TEXT_FRAGMENTS += ["'ll", "the", "<|endoftext|>", "unquestionably", "x" * 22]


def tokenize(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = [byte_encoding().encode_ordinary(word.decode()) for word in words.to_pylist()]
    return np.array(sum(ids, []), np.int32), counts_to_offsets(list(map(len, ids)))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_word_cache_preserves_token_ids_on_overflow(texts):
    expected = [byte_encoding().encode_ordinary(text) for text in texts]
    cache = WordCache(tokenize, max_words=8)
    for _ in range(3):
        ids, offsets = cache.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "same",
        "same",
        "word " * 300_000,
        "".join(rng.choices("abcde", k=20_000)),
    ]
    texts += [char * (MAX_SQL_WORD_LENGTH + n) for char in "a =" for n in (-1, 0, 1)]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in range(150)]
    bpe = ByteBpe.from_file(resolve_vocabulary_path(name))
    result_df = with_clashing_columns(make_documents(spark, texts, 2)).withColumn(
        "coded", bpe.round_trip("text")
    )
    assert collect_sorted(result_df, "doc_id", "coded.ids", "coded.decoded") == [
        (n, byte_encoding(name).encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]


def test_separate_encode_and_decode_with_unknown_ids_and_empty_input(spark):
    bpe = ByteBpe.from_file(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    ((ids,),) = make_documents(spark, ["Hi 東"], 1).select(bpe.encode("text")).collect()
    id_lists = [ids, ids[:-1], [], None, [1, None], [1, 99_999]]
    df = create_df(spark, "n int, ids array<int>", enumerate(id_lists)).coalesce(1)
    decoded = [
        content for _, content in collect_sorted(df.select("n", bpe.decode("ids")))
    ]
    assert decoded == [
        "Hi 東".encode(),
        byte_encoding().decode_bytes(ids[:-1]),
        b"",
        None,
        None,
        None,
    ]
    assert make_documents(spark, []).select(bpe.round_trip("text")).collect() == []
