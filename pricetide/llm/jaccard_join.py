"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would saturate its upper bitmaps and prune nothing, so the top
of the tree is stored in sparse form in Spark and the subtrees are built within tasks:

1. Prefix filtering: a document's *prefix* consists of its rarest shingles, enough to guarantee a
   minimum overlap with any similar document. Documents with fewer shared shingles are pruned.
2. The remaining documents are grouped into *branches* by their most frequent prefix shingle. A
   branch's signature is the union of its prefixes, with the range of document sizes per shingle.
3. Joining against these signatures finds the larger branches in which a document may have a match.
   Whole branches are not paired, because large ones nearly always share some shingle.
4. Branches are partitioned into bounded slices. Tasks build bitmap trees for a slice and for its
   candidates from other branches (``guests``) and traverse them together, returning a spanning
   forest of the links rather than all pairs. Candidates are replicated as compressed subsets of
   their slices (``parties``) and compared in batches.

A branch too large for one task is first clustered slice by slice. Large components found this way
are marked ``settled`` and skip further internal comparisons, so a huge group of duplicates takes
time linear in its size.

Only one step's shuffle files are kept on disk at a time. If the replicated subsets are much larger
than their source slices, they are processed in several *waves* to keep disk usage proportional to
the corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    nullif,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricetide.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    changes,
    mix64,
    counts_to_group_indices,
    to_ragged_array,
    concat_ranges,
)
from pricetide.llm.batches import (
    Columns,
    expand_rows,
    map_groups,
    map_texts,
    map_values,
)
from pricetide.llm.bloom import BlockedBloomFilter
from pricetide.llm.components import label_components_by_min_node
from pricetide.llm.shingles import RarityOrder, Shingles
from pricetide.llm.signature_tree import cluster_similar_sets, sum_neighbour_weights
from pricetide.operators.components import connected_components
from pricetide.operators.skew import lookup_join
from pricetide.sources.scratch import (
    measured,
    materialize_with_cleanup,
    transient_shuffles,
)

# Extend prefixes by one shingle per this many in the document, raising the required overlap too.
_EXTENSION = 32
# Fixed weight added to each document's shingle count, which bounds the documents per slice.
_DOCUMENT_WEIGHT = 256
_SLICE_KEY = ["branch", "slice"]
_SETS_SCHEMA = "ids array<long>, copies array<long>, sizes array<long>, shingles binary"
_AGGREGATED_SLICE_SCHEMA = f"branch long, slice long, links array<struct<a: long, b: long>>, bytes long, {_SETS_SCHEMA}"
_TILE_ASSIGNMENT_SCHEMA = (
    "struct<tile: struct<branch: long, slice: long, bundle: long>, side: boolean>"
)
_WHOLE_SLICE_EXPR = "CAST(NULL AS array<long>) AS guests"


class _Tile(NamedTuple):
    """Shingle sets from one slice, or from several on two ``sides``, weighted by ``copies``."""

    ids: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    sides: np.ndarray | None = None


TileComparator = Callable[[Fraction, _Tile], Columns]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Documents have ``doc_id`` and ``text``. Each shingle has ``shingle_words`` words; see
    ``Shingles``. Rows with no words, a null text or a null id have no links. Rows that share an id
    are treated as one document, which can be linked through any of its texts.

    The other settings affect only performance. ``slice_weight`` bounds the shingles per task.
    ``counter_bits`` sizes the broadcast rarity order, at one byte per counter. Each wave replicates
    about ``wave_bytes`` or twice the size of the stored slices, whichever is larger.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    slice_weight: int = 400_000
    counter_bits: int = 20
    wave_bytes: int = 128 << 20

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        n_shingles = map_values(
            "text", lambda texts: np.diff(self._sets(texts)[1]), "bigint"
        )
        return (
            docs.select(col("doc_id").cast("bigint"), n_shingles.alias("n_shingles"))
            .join(self.linked(docs), "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep the distinct rows of each component's smallest id; unlinked rows pass through."""
        linked_docs = self.linked(docs)
        duplicates = linked_docs.where("doc_id != component_id")
        representatives, unlinked_docs = _exclude_and_split_documents(
            docs.where(isnotnull("doc_id")), duplicates, among=linked_docs
        )
        deduplicated = unlinked_docs.unionByName(
            representatives.dropDuplicates(["doc_id", "text"])
        )
        return deduplicated.unionByName(docs.where(isnull("doc_id")))

    def linked(self, docs: DataFrame) -> DataFrame:
        """Materialize ``doc_id`` and ``component_id`` for documents with at least one link."""
        with transient_shuffles(docs.sparkSession):
            return materialize_with_cleanup(
                lambda: label_components_by_min_node(
                    self._links(_select_valid_texts(docs))
                ).toDF("doc_id", "component_id")
            )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, which must be unique, and direct link count, ``n_links``.

        Identical sets are compared once, through a representative. No other links can be skipped,
        so a group of distinct near-duplicates takes time quadratic in its size.
        """
        with transient_shuffles(docs.sparkSession):
            counts = materialize_with_cleanup(
                lambda: self._link_counts(_select_valid_texts(docs))
            )
        return (
            docs.select("doc_id").join(counts, "doc_id", "left").fillna({"n_links": 0})
        )

    def _links(self, texts: DataFrame) -> DataFrame:
        members = materialize_with_cleanup(
            lambda: _assign_branches(measured(self._candidates(texts)))
        )
        branches = measured(self._summaries(members))
        oversized_branches = branches.where("slices > 1")
        if oversized_branches.isEmpty():
            return self._traverse(texts, members, branches, _spanning_links)

        adjacent_pairs = (
            _explode_slices(oversized_branches)
            .where("slice > 0")
            .selectExpr(
                *_SLICE_KEY,
                "branch AS other_branch",
                "slice - 1 AS other_slice",
                "fill AS other_fill",
                _WHOLE_SLICE_EXPR,
            )
        )
        initial_components = materialize_with_cleanup(
            lambda: connected_components(
                self._traverse(
                    texts, members, oversized_branches, _spanning_links, adjacent_pairs
                )
            )
        )
        members = measured(self._settled(members, initial_components))
        branches = measured(self._summaries(members))
        return self._traverse(texts, members, branches, _spanning_links).union(
            initial_components
        )

    def _link_counts(self, texts: DataFrame) -> DataFrame:
        packed_sets = nullif(map_values("text", self._packed_sets, "binary"), lit(b""))
        digests = measured(
            texts.select("doc_id", md5(packed_sets).alias("digest"))
        ).dropna()
        digest_groups = measured(
            digests.groupBy("digest").agg(
                F.min("doc_id").alias("a"), count("*").alias("copies")
            )
        )
        doc_groups = measured(lookup_join(digests, digest_groups, ["digest"], "doc_id"))
        duplicates = doc_groups.where("doc_id != a")
        distinct_texts = DataFrame.unionByName(
            *_exclude_and_split_documents(texts, duplicates, among=duplicates)
        )
        members = _assign_branches(measured(self._candidates(distinct_texts))).drop(
            "copies"
        )
        members = measured(
            members.join(doc_groups.select("doc_id", "copies"), "doc_id")
        )
        partial_counts = self._traverse(
            texts, members, measured(self._summaries(members)), _count_linked_documents
        )
        return doc_groups.join(
            partial_counts.groupBy("a").agg(F.sum("b").alias("b")), "a", "left"
        ).select("doc_id", (zeroifnull("b") + col("copies") - 1).alias("n_links"))

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Shingles(texts, self.shingle_words).sets()

    def _packed_sets(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*self._sets(texts))

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return the documents that pass the prefix filter, with their shared prefix shingles."""
        broadcast_order = texts.sparkSession.sparkContext.broadcast(
            RarityOrder.of(texts, self.shingle_words, self.counter_bits)
        )
        # Routing keys depend on batch boundaries, so sort to make task retries deterministic.
        prefixes = map_texts(
            texts.sortWithinPartitions("doc_id", "text"),
            lambda batch: self._prefixes(batch, broadcast_order.value),
            "route long, token long, doc_id long, size int",
        )
        route_count = count("*").over(Window.partitionBy("route"))
        shared_tokens = prefixes.withColumn("holders", route_count).where(
            "holders > 1 OR token IS NOT NULL"
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap_sql = (
            f"(min(size) * {numerator}L + {denominator - 1}) DIV {denominator}"
        )
        return (
            shared_tokens.groupBy("doc_id")
            .agg(
                collect_set(coalesce("token", "route")).alias("tokens"),
                F.min("size").cast("bigint").alias("smallest"),
                F.max("size").cast("bigint").alias("largest"),
                expr(f"1 + ({min_overlap_sql}) DIV {_EXTENSION}").alias("needed"),
            )
            .where("size(tokens) >= needed")
        )

    def _prefixes(self, batch: pa.RecordBatch, rarity_order: RarityOrder) -> Columns:
        """Return a batch's prefix shingles, each with a partition key in ``route``.

        A shingle's first occurrence is keyed by its value, and repeats are salted to avoid skew.
        ``token`` is non-null only for shingles that occur more than once within the batch.
        """
        shingles = Shingles(batch["text"], self.shingle_words)
        ranks, offsets = shingles.sets(rarity_order.ranks(shingles))
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlap + 1 + sizes // _EXTENSION
        )
        tokens = mix64(ranks[concat_ranges(offsets[:-1], prefix_lengths)]).view(
            np.int64
        )
        text_indices = counts_to_group_indices(prefix_lengths)
        ids = batch["doc_id"].to_numpy()[text_indices]

        token_order = np.argsort(tokens)
        is_run_start = changes(tokens[token_order])
        is_first, is_unique = np.empty((2, len(tokens)), bool)
        is_first[token_order], is_unique[token_order] = (
            is_run_start,
            is_run_start & np.roll(is_run_start, -1),
        )
        salted_keys = mix64((tokens + ids).view(np.uint64)).view(np.int64)
        return {
            "route": np.where(is_first, tokens, salted_keys),
            "token": pa.array(tokens, mask=is_unique),
            "doc_id": ids,
            "size": sizes[text_indices],
        }

    def _summaries(self, members: DataFrame) -> DataFrame:
        load_factor = F.sum(col("largest") + _DOCUMENT_WEIGHT) / self.slice_weight
        return members.groupBy("branch").agg(
            ceil(load_factor).alias("slices"),
            (load_factor / ceil(load_factor)).alias("fill"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            F.min("needed").alias("needed"),
            bool_and("settled").alias("settled"),
        )

    def _settled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Move each large component into its own branch and mark it ``settled``."""
        labelled_members = members.join(
            components.toDF("doc_id", "component_id"), "doc_id", "left"
        )
        large_components = (
            labelled_members.dropna(subset="component_id")
            .groupBy("component_id")
            .agg(F.sum(col("largest") + _DOCUMENT_WEIGHT).alias("weight"))
            .where(col("weight") > self.slice_weight / 4)
        )
        in_large_component = isnotnull("weight")
        branch = when(in_large_component, xxhash64("component_id")).otherwise(
            col("branch")
        )
        return (
            lookup_join(
                labelled_members, large_components, ["component_id"], "doc_id", "left"
            )
            .withColumns({"branch": branch, "settled": in_large_component})
            .select(members.columns)
        )

    def _visits(self, members: DataFrame, branches: DataFrame) -> DataFrame:
        """Pair each document with every larger branch (``host``) whose signature allows a match."""
        doc_tokens = members.withColumn("token", explode("tokens")).drop(
            "tokens", "settled", "copies"
        )
        token_flags = doc_tokens.groupBy("token").agg(
            (F.min("branch") != F.max("branch")).alias("crosses")
        )
        cross_branch_tokens = measured(token_flags.where("crosses").select("token"))
        doc_tokens, _ = BlockedBloomFilter(cross_branch_tokens, ["token"]).split(
            doc_tokens
        )
        branch_sizes = branches.select("branch", "slices", "fill")
        doc_tokens = measured(
            lookup_join(doc_tokens, branch_sizes, ["branch"], "doc_id")
        )

        branch_sort_key = struct("slices", "fill", "branch")
        signatures = doc_tokens.groupBy("token", branch_sort_key.alias("host")).agg(
            F.min("smallest").alias("host_smallest"),
            F.max("largest").alias("host_largest"),
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = least("largest", "host_largest")
        return (
            doc_tokens.join(signatures, "token")
            .where(branch_sort_key < col("host"))
            .where(
                max_overlap * denominator
                >= greatest("smallest", "host_smallest") * numerator
            )
            .groupBy("doc_id", col("host.branch").alias("host"), "needed")
            .count()
            .where("count >= needed")
            .select("doc_id", "host")
        )

    def _slice_pairs(self, members: DataFrame, branches: DataFrame) -> DataFrame:
        """Return the pairs of slices to compare.

        ``guests`` lists the candidate ids in the other slice, or is null to select all of them.
        """
        slice_counts = branches.select("branch", "slices")
        fill_ratio = F.sum(col("largest") + _DOCUMENT_WEIGHT) / self.slice_weight
        candidate_subsets = (
            self._visits(members, branches)
            .join(members.select("doc_id", "branch", "largest"), "doc_id")
            .join(slice_counts, "branch")
            .groupBy(
                "host",
                col("branch").alias("other_branch"),
                _slice().alias("other_slice"),
            )
            .agg(
                fill_ratio.alias("other_fill"),
                sort_array(collect_list("doc_id")).alias("guests"),
            )
            .withColumnRenamed("host", "branch")
        )
        cross_branch_pairs = _explode_slices(
            candidate_subsets.join(slice_counts, "branch")
        ).drop("slices")
        same_branch_pairs = (
            _explode_slices(branches.where("NOT settled"))
            .where("slice > 0")
            .selectExpr(
                *_SLICE_KEY,
                "branch AS other_branch",
                "explode(sequence(0, slice - 1)) AS other_slice",
                "fill AS other_fill",
                _WHOLE_SLICE_EXPR,
            )
        )
        return cross_branch_pairs.unionByName(same_branch_pairs)

    def _traverse(
        self,
        texts: DataFrame,
        members: DataFrame,
        branches: DataFrame,
        compare: TileComparator,
        slice_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``compare`` within each slice and across ``slice_pairs`` (default: all candidates)."""
        slice_pairs = (
            self._slice_pairs(members, branches) if slice_pairs is None else slice_pairs
        )
        tile_assignments = measured(_assign_slices_to_tiles(slice_pairs))
        paired_branches = tile_assignments.select(
            "branch", lit(True).alias("paired")
        ).distinct()
        branch_metadata = branches.select("branch", "slices", "settled").join(
            paired_branches, "branch", "left"
        )
        slice_assignments = measured(
            lookup_join(
                members.select("doc_id", "copies", "branch"),
                branch_metadata,
                ["branch"],
                "doc_id",
            )
            .withColumn("slice", _slice())
            .drop("slices")
        )
        candidate_texts, _ = BlockedBloomFilter(slice_assignments, ["doc_id"]).split(
            texts
        )
        shingle_sets = lookup_join(
            candidate_texts, slice_assignments, ["doc_id"], "text"
        ).withColumn("shingles", map_values("text", self._packed_sets, "binary"))
        compare = partial(compare, self.threshold)
        aggregate_slice = partial(_aggregate_slice, compare)
        slices = measured(
            map_groups(
                shingle_sets.drop("text"),
                _SLICE_KEY,
                aggregate_slice,
                _AGGREGATED_SLICE_SCHEMA,
            )
        )
        stored_slices = slices.where("bytes IS NOT NULL").drop("links")
        waves = self._waves(tile_assignments, stored_slices)
        cross_slice_results = [
            measured(_compare_tiles(compare, wave, stored_slices)) for wave in waves
        ]
        return reduce(
            DataFrame.union, cross_slice_results, slices.select(inline("links"))
        )

    def _waves(self, tile_assignments: DataFrame, slices: DataFrame) -> list[DataFrame]:
        """Hash-partition the assignments by tile to limit the bytes replicated per wave."""
        (stored_bytes,) = slices.agg(zeroifnull(F.sum("bytes"))).first()
        subset_bytes = least("bytes", col("fill") * (8 * self.slice_weight))
        (replicated_bytes,) = (
            tile_assignments.join(slices, _SLICE_KEY)
            .agg(zeroifnull(F.sum(subset_bytes)))
            .first()
        )
        n_waves = math.ceil(
            replicated_bytes / max(self.wave_bytes, 2 * stored_bytes, 1)
        )
        return [
            tile_assignments.where(pmod(xxhash64("tile"), n_waves) == wave)
            for wave in range(n_waves)
        ]


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), "text").dropna()


def _exclude_and_split_documents(
    docs: DataFrame, excluded: DataFrame, among: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop ``excluded`` ids and return the rows whose id may be in ``among``, then the rest.

    Only the possible matches are shuffled, so ``excluded`` must be a subset of ``among``.
    """
    ids = among.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    possible_matches, unmatched = BlockedBloomFilter(ids, ["doc_id"]).split(docs)
    return (
        possible_matches.join(excluded.select("doc_id"), "doc_id", "left_anti"),
        unmatched,
    )


def _assign_slices_to_tiles(slice_pairs: DataFrame) -> DataFrame:
    """Build tiles with a slice on one ``side`` and a slice's worth of candidates on the other."""
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(
        "other_branch", "other_slice"
    )
    bundle_index = floor(F.sum("other_fill").over(slice_window) - col("other_fill"))
    left_side = expr(
        f"struct(branch, slice, {_WHOLE_SLICE_EXPR}, double(NULL) AS fill, true AS side)"
    )
    right_side = expr(
        "struct(other_branch AS branch, other_slice AS slice, guests,"
        " other_fill AS fill, false AS side)"
    )
    tiled_pairs = slice_pairs.withColumn(
        "tile", struct(*_SLICE_KEY, bundle_index.alias("bundle"))
    )
    return tiled_pairs.select("tile", inline(array(left_side, right_side))).distinct()


def _compare_tiles(
    compare: Callable[[_Tile], Columns], tile_assignments: DataFrame, slices: DataFrame
) -> DataFrame:
    """Replicate shingle sets to their assigned tiles and compare the two sides of each tile."""
    slice_subsets = (
        tile_assignments.groupBy(*_SLICE_KEY, "guests")
        .agg(collect_list(struct("tile", "side")).alias("seats"))
        .groupBy(*_SLICE_KEY)
        .agg(collect_list(struct("guests", "seats")).alias("parties"))
    )
    shingle_sets = expand_rows(
        slice_subsets.join(slices, _SLICE_KEY),
        _iter_slice_subsets,
        f"seats array<{_TILE_ASSIGNMENT_SCHEMA}>, {_SETS_SCHEMA}",
    )
    tile_inputs = shingle_sets.select("*", inline("seats")).drop("seats")
    return map_groups(
        tile_inputs, ["tile"], partial(_across, compare), "a long, b long"
    )


def _aggregate_slice(compare: Callable[[_Tile], Columns], rows: pa.Table) -> Columns:
    """Aggregate a slice into one row with its internal links and, if paired, its compressed sets."""
    metadata = (
        rows.select([*_SLICE_KEY, "settled", "paired"]).slice(0, 1).to_pylist()[0]
    )
    ids = rows["doc_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    tokens, offsets = to_ragged_array(rows["shingles"], np.uint64)
    slice_row = (
        dict.fromkeys(("links", "bytes", "ids", "copies", "sizes", "shingles"))
        | metadata
    )
    if len(ids) > 1 and not metadata["settled"]:
        links = compare(_Tile(ids, copies, tokens, offsets))
        slice_row["links"] = list(zip(links["a"], links["b"]))
    if metadata["paired"]:
        slice_row |= _compress_sets(ids, copies, np.diff(offsets), tokens)
        slice_row["bytes"] = len(slice_row["shingles"])
    return {name: [value] for name, value in slice_row.items()}


def _iter_slice_subsets(whole: dict) -> Iterator[dict]:
    """Yield a row per subset in ``parties``, with the sets selected by ``guests`` (all if null)."""
    ids, copies, sizes = (np.array(whole[name]) for name in ("ids", "copies", "sizes"))
    tokens = _decompress_shingles(whole["shingles"], sizes)
    starts = counts_to_offsets(sizes)[:-1]
    for subset in whole["parties"]:
        if subset["guests"] is None:
            yield whole | subset
            continue
        mask = np.isin(ids, subset["guests"])
        subset_tokens = tokens[concat_ranges(starts[mask], sizes[mask])]
        yield subset | _compress_sets(
            ids[mask], copies[mask], sizes[mask], subset_tokens
        )


def _compress_sets(
    ids: np.ndarray, copies: np.ndarray, sizes: np.ndarray, tokens: np.ndarray
) -> dict:
    shingles = pa.compress(tokens, "zstd", asbytes=True)
    return {"ids": ids, "copies": copies, "sizes": sizes, "shingles": shingles}


def _decompress_shingles(shingles: bytes | pa.Buffer, sizes: np.ndarray) -> np.ndarray:
    return np.frombuffer(pa.decompress(shingles, 8 * sizes.sum(), "zstd"), np.uint64)


def _across(compare: Callable[[_Tile], Columns], slices: pa.Table) -> Columns:
    ids, copies, sizes = (
        slices[name].to_numpy() for name in ("ids", "copies", "sizes")
    )
    tokens = [
        _decompress_shingles(compressed.as_buffer(), set_sizes)
        for compressed, set_sizes in zip(slices["shingles"], sizes)
    ]
    offsets = counts_to_offsets(np.concatenate(sizes))
    sides = np.repeat(slices["side"], list(map(len, ids)))
    return compare(_Tile(*map(np.concatenate, (ids, copies, tokens)), offsets, sides))


def _spanning_links(threshold: Fraction, tile: _Tile) -> Columns:
    """Link each document ``a`` to the smallest id ``b`` in its component, skipping singletons."""
    roots = cluster_similar_sets(tile.tokens, tile.bounds, threshold, tile.sides)
    min_ids = tile.ids.copy()
    np.minimum.at(min_ids, roots, tile.ids)
    is_linked = np.bincount(roots)[roots] > 1
    return {"a": tile.ids[is_linked], "b": min_ids[roots[is_linked]]}


def _count_linked_documents(threshold: Fraction, tile: _Tile) -> Columns:
    """Return each linked document ``a`` in the tile with its number of matching documents ``b``."""
    link_counts = sum_neighbour_weights(
        tile.tokens, tile.bounds, threshold, tile.sides, tile.copies
    )
    return {"a": tile.ids[link_counts > 0], "b": link_counts[link_counts > 0]}


def _assign_branches(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to a branch keyed by its token with the highest document frequency."""
    doc_tokens = candidates.select("doc_id", explode("tokens").alias("token"))
    frequent_tokens = doc_tokens.groupBy("token").count().where("count > 2")
    branch_assignments = (
        lookup_join(doc_tokens, frequent_tokens, ["token"], "doc_id")
        .groupBy("doc_id")
        .agg(F.max(struct("count", "token"))["token"].alias("branch"))
    )
    return candidates.join(branch_assignments, "doc_id", "left").withColumns(
        {
            "branch": coalesce("branch", array_max("tokens")),
            "settled": lit(False),
            "copies": lit(1).cast("bigint"),
        }
    )


def _slice() -> Column:
    return pmod(xxhash64("doc_id"), "slices")


def _explode_slices(branches: DataFrame) -> DataFrame:
    return branches.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
