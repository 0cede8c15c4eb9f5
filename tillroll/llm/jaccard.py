"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Under any global token ordering, two similar sets share at least one prefix token. The first
ordering, by ascending document frequency, is used to build an inverted index. Candidate pairs from
the index must also pass the prefix filter of each additional ordering before verification (Rong et
al., 2013). Every ordering starts with the shingles unique to one document. These cannot match, so a
document whose prefix contains only unique shingles is pruned without being indexed.

Large clusters are never expanded into all their pairs. Identical sets are deduplicated up front.
Near-duplicates are first compared with the leader (most central document) of their posting lists,
and only pairs that are not yet connected by the resulting edges are enumerated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import as_lists, lengths_to_offsets, lengths_to_run_ids
from tillroll.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    Block,
    aggregate_corpus_counts,
    scatter_to_shards,
    gather_from_shards,
    create_large_row_scratch,
    map_blocks,
    cogroup_apply,
    shard_count,
    to_blocks,
)
from tillroll.llm.documents import select_one_per_key
from tillroll.llm.hashing import combine
from tillroll.operators.components import connected_components
from tillroll.operators.joins import attach, union_all
from tillroll.operators.ranking import top_per_group
from tillroll.storage.scratch import ScratchTables, materialize

_LEADERS_PER_SET = 2
# Enumerating this many pairs per posting costs about as much as another leader pass.
_PAIRS_PER_POSTING = 2


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their `words`-grams is at least `percent`%."""

    words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or self.orders < 2:
            raise ValueError(
                "need at least one word, a percentage from 1 to 100 and two orders"
            )

    @property
    def prefix_columns(self) -> list[str]:
        """The prefix column names, one for each ordering after the first."""
        return [f"prefix_{order}" for order in range(1, self.orders)]


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Full texts are split on ASCII whitespace with A-Z lowercased, and shingles are identified by
    63-bit hashes. A text shorter than the shingle width forms a single shingle. A null text or one
    without words has no shingles and matches nothing. Each row is a separate document, even if it
    is duplicated or its id is null; a component's id is null only if all its members' ids are.
    Empty input produces an empty result, and other columns are ignored.

    Returns:
        One row per input row: the id, ``n_shingles``, ``component_id`` (the group's smallest id),
        ``component_size``, ``text_hash`` (of the original text) and ``kept``, which marks the
        group's row with the smallest id, breaking ties by the smallest hash.
    """
    with create_large_row_scratch(docs.sparkSession) as scratch:
        profiles = _profile_documents(
            docs, id_column, text_column, similarity, block_bytes, scratch
        )
        sets = scratch.store(_deduplicate_sets(profiles))
        labels = _assign_components(
            sets.select("digest", "node"), _find_components(sets, similarity, scratch)
        )

        rows = profiles.select("row.*", "size", "digest")
        sort_key = F.struct(F.isnull("id").alias("last"), "id", "text_hash")
        members = attach(rows, labels, "digest", "inner", match_nulls=False)
        groups = members.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("component_size")
        )
        singletons = rows.filter("digest IS NULL").withColumns(
            {"first": sort_key, "component_size": F.lit(1)}
        )
        all_rows = attach(members, groups, "component", "inner").unionByName(
            singletons, True
        )
        return materialize(
            all_rows.select(
                F.col("id").alias(id_column),
                F.col("size").alias("n_shingles"),
                F.col("first.id").alias("component_id"),
                "component_size",
                "text_hash",
                sort_key.eqNullSafe(F.col("first")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the original rows marked ``kept`` by `find_near_duplicates`, one per id and text."""
    groups = find_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    keep_keys = groups.filter("kept").select(id_column, "text_hash")
    return select_one_per_key(
        docs, [docs[id_column], F.xxhash64(docs[text_column])], keep_keys
    )


def _profile_documents(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    similarity: Similarity,
    block_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Compute each document's set size and, if it can match, its digest, shingles and prefixes."""
    text = docs[text_column]
    row = F.struct(docs[id_column].alias("id"), F.xxhash64(text).alias("text_hash"))
    blocks = scratch.store(to_blocks(docs, text, row, block_bytes))
    num_shards = shard_count(blocks)

    def count_shingles(block: Block) -> pa.Table:
        keys, counts = np.unique(
            _shingle_sets(block, similarity.words)[0], return_counts=True
        )
        return scatter_to_shards(block.number, num_shards, keys, counts=counts)

    def build_profiles(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        return _profile_block(
            Block.read(block_table), gather_from_shards(responses, "totals"), similarity
        )

    counts = map_blocks(blocks, count_shingles, COUNTS_SCHEMA)
    totals = scratch.store(aggregate_corpus_counts(counts).drop("owned"))
    prefix_ddl = "".join(f", {name} array<int>" for name in similarity.prefix_columns)
    schema = StructType.fromDDL(
        f"size long, digest binary, shared array<long>, indexed long{prefix_ddl}"
    ).add("row", blocks.schema["rows"].dataType.elementType)
    profiled = cogroup_apply(blocks, totals, "block", build_profiles, schema)
    profiles = scratch.store(
        profiled.withColumn("node", F.monotonically_increasing_id())
    )
    scratch.release(blocks, totals)
    return profiles


def _shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingles, concatenated, and the size of each set."""
    # Zero-pad each document so that one shorter than the shingle width still yields a shingle.
    pad_positions = np.repeat(np.cumsum(block.lengths), width - 1)
    words = np.insert(block.vocabulary[block.tokens], pad_positions, 0)
    num_windows = max(len(words) - width + 1, 0)
    hashes = reduce(
        combine, (words[offset : offset + num_windows] for offset in range(width))
    )

    counts = np.maximum(block.lengths - width + 1, np.minimum(block.lengths, 1))
    starts = lengths_to_offsets(block.lengths + width - 1).tolist()
    sets = [
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, counts.tolist())
    ]
    shingles = np.concatenate(sets)
    doc_idx = lengths_to_run_ids(counts)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return shingles[is_first], np.bincount(doc_idx[is_first], minlength=len(counts))


def _profile_block(
    block: Block, totals: np.ndarray, similarity: Similarity
) -> pa.Table:
    shingles, sizes = _shingle_sets(block, similarity.words)
    frequencies = totals[np.unique(shingles, return_inverse=True)[1]]
    doc_idx = lengths_to_run_ids(sizes)
    num_shared = np.bincount(doc_idx[frequencies > 1], minlength=len(sizes))
    min_overlap = np.maximum(-(-sizes * similarity.percent // 100), 1)
    # Prefix length after excluding the shingles unique to the document.
    prefix_len = np.maximum(num_shared - min_overlap + 1, 0)

    offsets = lengths_to_offsets(sizes).tolist()
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end].tobytes()) if can_match else None
        for start, end, can_match in zip(offsets, offsets[1:], prefix_len.tolist())
    ]
    mask = (frequencies > 1) & (prefix_len > 0)[doc_idx]
    shingles, frequencies, doc_idx = shingles[mask], frequencies[mask], doc_idx[mask]
    num_shared[prefix_len == 0] = 0
    in_prefix = (
        np.arange(len(shingles)) - lengths_to_offsets(num_shared)[doc_idx]
        < prefix_len[doc_idx]
    )

    columns = {
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "shared": as_lists(shingles[np.lexsort((frequencies, doc_idx))], num_shared),
        "indexed": prefix_len,
    }
    for order, name in enumerate(similarity.prefix_columns, start=1):
        # Each additional ordering permutes the shingles within progressively wider frequency bands.
        bands = np.frexp(frequencies)[1] // order**2
        ranked = shingles[np.lexsort((combine(shingles, order), bands, doc_idx))]
        columns[name] = as_lists(ranked[in_prefix].astype(np.int32), prefix_len)
    return pa.table({**columns, "row": block.rows})


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    matchable = profiles.filter("digest IS NOT NULL").drop("row")
    representatives = matchable.groupBy("digest").agg(F.min("node").alias("node"))
    return matchable.join(representatives.select("node"), "node", "semi")


def _build_inverted_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an inverted index of the prefixes under the first ordering.

    The overlap of two sets is bounded by the tokens each has from their first shared token onward.
    ``reach`` is the maximum size of a matching set under that bound.
    """
    prefix = F.slice("shared", 1, F.col("indexed").cast("int"))
    postings = sets.select(
        "node",
        "size",
        F.size("shared").alias("n"),
        F.posexplode(prefix).alias("place", "token"),
    )
    percent = similarity.percent
    max_size_expr = f"bigint(n - place) * {100 + percent} div {percent} - size AS reach"
    return postings.selectExpr("token", "node", "size", max_size_expr)


def _find_components(
    sets: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge.

    Leader passes repeat while the estimated pair count is over budget and at least halves per pass.
    """
    postings = _build_inverted_index(sets, similarity).withColumn(
        "component", F.col("node")
    )
    pair_budget = _PAIRS_PER_POSTING * (sets.agg(F.sum("indexed")).first()[0] or 0)
    edges = []
    prev_num_pairs = math.inf
    num_pairs = math.inf
    while pair_budget < num_pairs <= prev_num_pairs / 2:
        edges.append(_verify(_leader_candidates(postings), sets, similarity, scratch))
        components = connected_components(union_all(edges))
        relabelled = _assign_components(postings.drop("component"), components)
        postings = scratch.replace(postings, _filter_unresolved_postings(relabelled))
        prev_num_pairs = num_pairs
        num_pairs = _estimate_candidate_pairs(postings)
    edges.append(_verify(_all_candidates(postings), sets, similarity, scratch))
    if edges[-1].isEmpty():
        return components
    return connected_components(union_all(edges))


def _assign_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that could still merge two components through their token."""
    is_unresolved = F.expr(
        "min(component) < max(component) AND any(reach >= size) AS is_open"
    )
    token_stats = postings.groupBy("token").agg(
        is_unresolved,
        F.min("size").alias("other_size"),
        F.max("reach").alias("other_reach"),
    )
    joined = attach(
        postings, token_stats.filter("is_open"), "token", "inner", match_nulls=False
    )
    return joined.filter(_passes_positional_filter()).select(*postings.columns)


def _estimate_candidate_pairs(postings: DataFrame) -> float:
    """Return an upper bound on the number of pairs that `_all_candidates` would evaluate."""
    groups = postings.groupBy("token", "component").agg(
        F.expr("double(count(*)) AS sets"), F.expr("count_if(reach >= size) AS smaller")
    )
    num_pairs = F.expr("sum(smaller) * sum(sets) - sum(smaller * sets) AS pairs")
    return groups.groupBy("token").agg(num_pairs).agg(F.sum("pairs")).first()[0] or 0


def _with_other_prefix(df: DataFrame, key: str) -> DataFrame:
    return df.toDF(*(name if name == key else f"other_{name}" for name in df.columns))


def _passes_positional_filter() -> Column:
    return F.expr("size <= other_reach AND other_size <= reach")


def _leader_candidates(postings: DataFrame) -> DataFrame:
    """Pair each set with the most frequent leaders of its tokens.

    A token's leader is the set in which it appears earliest, relative to the set's size.
    """
    leader_expr = F.expr(
        "max(struct(reach / size, node, size, reach, component)) AS best"
    )
    leaders = postings.groupBy("token").agg(leader_expr)
    leaders = leaders.select(
        "token", "best.node", "best.size", "best.reach", "best.component"
    )
    joined = attach(
        postings,
        _with_other_prefix(leaders, "token"),
        "token",
        "inner",
        match_nulls=False,
    )
    eligible = joined.filter(
        _passes_positional_filter() & F.expr("component != other_component")
    )
    pair_counts = eligible.groupBy("node", "other_node").count()
    order_by = [F.desc("count"), "other_node"]
    top_pairs = top_per_group(
        pair_counts, ["node"], order_by, _LEADERS_PER_SET, salted=False
    )
    return _deduplicate_pairs(top_pairs)


def _all_candidates(postings: DataFrame) -> DataFrame:
    """Generate all cross-component candidate pairs from the inverted index.

    The smaller set of a pair is joined first to a per-token summary of each other component, and
    only then to its members, which avoids enumerating pairs within a component.
    """
    summaries = postings.groupBy("token", "component").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    probes = postings.filter("reach >= size")
    joined = attach(
        probes,
        _with_other_prefix(summaries, "token"),
        "token",
        "inner",
        match_nulls=False,
    )
    eligible = joined.filter(
        _passes_positional_filter() & F.expr("component != other_component")
    )
    pairs = attach(
        eligible.drop("other_size", "other_reach"),
        _with_other_prefix(postings, "token"),
        ["token", "other_component"],
        "inner",
    )
    is_smaller = F.expr("size < other_size OR size = other_size AND node < other_node")
    return _deduplicate_pairs(pairs.filter(_passes_positional_filter() & is_smaller))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(node, other_node) AS node", "greatest(node, other_node) AS other_node"
    ).distinct()


def _verify(
    candidates: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the candidates that pass every additional prefix filter and the Jaccard threshold."""
    candidates = scratch.store(candidates)
    candidate_nodes = candidates.selectExpr("explode(array(node, other_node)) AS node")

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        lookup = sets.select("node", *columns).join(candidate_nodes, "node", "semi")
        return pairs.join(lookup, "node").join(
            _with_other_prefix(lookup, ""), "other_node"
        )

    prefixes = similarity.prefix_columns
    prefix_filter = " AND ".join(
        f"arrays_overlap({name}, other_{name})" for name in prefixes
    )
    filtered = (
        join_both_sides(candidates, *prefixes)
        .filter(prefix_filter)
        .select("node", "other_node")
    )
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    total_size = F.col("size") + F.col("other_size")
    meets_threshold = (
        overlap * (100 + similarity.percent) >= total_size * similarity.percent
    )
    edges = join_both_sides(filtered, "size", "shared").filter(meets_threshold)
    return scratch.store(edges.select("node", "other_node"))
