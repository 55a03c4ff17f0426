"""Brute-force reference implementations of the operators in plain Python."""

import base64
import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from pricetide.llm.byte_bpe import SPLIT_PATTERN
from pricetide.llm.corpus import resolve_vocabulary_path


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def remove_duplicate_windows(texts: list[str | None], window: int) -> list[list[str]]:
    """Return each text's words, excluding those in any window that occurs more than once."""
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        [tuple(w[n : n + window]) for n in range(len(w) - window + 1)]
        for w in word_lists
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    deduplicated = []
    for words, doc_ngrams in zip(word_lists, ngrams):
        covered = {
            n + k
            for n, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        deduplicated.append([word for n, word in enumerate(words) if n not in covered])
    return deduplicated


def build_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[n : n + size])
        for n in range(max(1, len(words) - size + 1))
        if words
    }


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def jaccard_components(sets: dict[int, set], threshold: Fraction) -> dict[int, int]:
    def is_similar(a: set, b: set) -> bool:
        if not a or min(len(a), len(b)) < 0.99 * float(threshold) * max(len(a), len(b)):
            return False
        overlap = len(a & b)
        return overlap >= threshold * (len(a) + len(b) - overlap)

    return connected_components(
        sets, (p for p in combinations(sets, 2) if is_similar(sets[p[0]], sets[p[1]]))
    )


def cosine_links(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    """Map each ID in ``(id, vector, label)`` rows to its similarity-graph degree and component."""
    valid_rows = [
        (vec_id, np.array(vector, float), label)
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and np.isfinite(np.array(vector, float)).all()
        and any(vector)
    ]
    edges = [
        (a, b)
        for (a, u, label_a), (b, v, label_b) in combinations(valid_rows, 2)
        if label_a == label_b
        and len(u) == len(v)
        and u @ v >= threshold * np.sqrt((u @ u) * (v @ v))
    ]
    degree = Counter(node for edge in edges for node in edge)
    return {
        vec_id: (degree[vec_id], root)
        for vec_id, root in connected_components((r[0] for r in rows), edges).items()
    }


def top_k(
    queries: dict[int, list], corpus: list[tuple[int, list]], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in corpus
            if n != query_id
        ]
        neighbors += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


@cache
def byte_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))


def encode_document(text: str | None) -> list[int]:
    return word_tokenizer().encode(text or "", add_special_tokens=False).ids + [1]
