"""Detect near-duplicate documents with bottom-k MinHash.

1. Hash each document's shingles with a single hash function; the k smallest values are its sketch.
   Documents with identical shingle sets are collapsed to one representative.
2. Build an inverted index of sketch values to find overlapping sketches. Sufficiently similar
   sketches must share one of their shortest posting lists, so boilerplate generates no candidates.
3. Within each candidate group, estimate a pair's similarity from the sketch of its union.
   Documents without a likely match are filtered out before any text is shuffled.
4. Verify every edge with the exact Jaccard similarity of the full shingle sets.

No step materializes candidate pairs. A group too large for one task is split into blocks, and any
documents still unconnected afterwards are compared with every block, so no edge is missed. This
last step is quadratic only in the number of documents that are very similar but not connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit

from wardlake.llm.bottom_k import SetBlock, Similarity
from wardlake.llm.components import find_connected_components
from wardlake.llm.corpus import (
    DOC_KEY_EXPR,
    TEXT,
    stored,
    stores_result,
    unwrap_rows,
    wrap_rows,
)
from wardlake.llm.words import slice_batches
from wardlake.operators.joins import broadcast_if_small, join_skewed
from wardlake.workers import (
    Batches,
    Columns,
    to_column_batches,
    map_batches,
    map_groups,
)

# Approximate maximum number of shingles per block, applied in addition to the document limit.
_BLOCK_SHINGLES = 1_000_000


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per input row.

    A-Z are lower-cased. A text shorter than a shingle counts as one shingle; a null or blank text
    has no shingles and matches nothing. Each connected component is labelled with its smallest id,
    and the rows with that id are kept. Duplicate rows produce duplicate results, and different
    texts with the same smallest id share a component. A row with a null id creates no edges: it
    takes the component of an identical shingle set if there is one, and otherwise has a null
    component and is kept.
    """
    labelled = _label_components(documents, similarity, block_documents)
    return labelled.select("doc.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = 1000,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated by id and text."""
    retained_keys = (
        _label_components(documents, similarity, block_documents)
        .filter("kept")
        .select("doc")
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("tie_break"))
    rows = wrap_rows(documents).selectExpr(
        "doc", "row", "xxhash64(string(row)) AS tie_break"
    )
    deduplicated = rows.withColumn("copy", row_number).filter("copy = 1")
    return unwrap_rows(deduplicated.join(retained_keys, "doc", "left_semi"))


@stores_result
def _label_components(
    documents: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    sketches = stored(
        map_batches(
            documents.selectExpr(DOC_KEY_EXPR, TEXT),
            partial(_compute_sketches, similarity),
            "doc struct<doc_id: long, text_hash: long>, n_shingles long, fingerprint binary,"
            " sketch array<long>",
        )
    )
    representatives = stored(
        sketches.filter("n_shingles > 0 AND doc.doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles", "sketch")
        .agg(expr("min(doc.doc_id) AS doc_id"))
        .withColumn(
            "load", greatest("n_shingles", lit(_BLOCK_SHINGLES // block_documents))
        )
    )
    candidates = _prefilter_candidates(
        _build_candidate_groups(representatives, similarity),
        representatives,
        similarity,
    )
    components = _cluster_verified_candidates(candidates, documents, similarity)
    labels = representatives.join(components, "doc_id", "left").selectExpr(
        "fingerprint", "coalesce(component, doc_id) AS component"
    )
    return (
        join_skewed(sketches, labels, "fingerprint", "left")
        .selectExpr(
            "doc", "n_shingles", "coalesce(component, doc.doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc.doc_id <=> component_id"))
    )


def _compute_sketches(similarity: Similarity, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        summaries = (
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                hashes[: similarity.sketch_size].copy(),
            )
            for chunk in slice_batches([batch])
            for hashes in similarity.shingle_sets(chunk["text"])
        )
        yield batch["doc"], *next(to_column_batches(summaries, batch.num_rows))


def _build_candidate_groups(
    representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Group documents by the ``hub`` (smallest id) of each posting list that may hold a match.

    Lists with the same hub form one candidate group, so a pair that shares many values is compared
    only once in that group. A sketch that must share m values can skip its m - 1 longest lists.
    """
    min_overlap_sql = f"int(ceil(size(sketch) * {similarity.min_agreement} / {similarity.sketch_size}))"
    postings = representatives.selectExpr(
        "doc_id", "load", f"{min_overlap_sql} AS needed", "explode(sketch) AS value"
    )
    posting_stats = (
        postings.groupBy("value")
        .agg(expr("count(*) AS length"), expr("min(doc_id) AS hub"))
        .filter("length > 1")
    )
    shortest_lists_sql = "slice(sort_array(lists), 1, size(lists) - needed + 1)"
    return stored(
        join_skewed(postings, posting_stats, "value")
        .groupBy("doc_id", "load", "needed")
        .agg(expr("collect_list(struct(length, value, hub)) AS lists"))
        .filter("size(lists) >= needed")
        .selectExpr(
            f"explode(array_distinct({shortest_lists_sql}.hub)) AS hub",
            "doc_id",
            "load",
        )
    )


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` each candidate group needs, dropping single-member groups."""
    group_sizes = (
        members.groupBy("hub")
        .agg(
            expr(f"ceil(sum(load) / {_BLOCK_SHINGLES}) AS blocks"),
            expr("count(*) AS size"),
        )
        .filter("size > 1")
    )
    return join_skewed(
        members, group_sizes.selectExpr("hub", "least(blocks, size) AS blocks"), "hub"
    )


def _filter_by_ids(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Semi-join rows to a materialized id list, broadcasting it if small to avoid a shuffle."""
    return rows.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )


def _prefilter_candidates(
    members: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Narrow each candidate group to clusters of likely matches, using only sketches.

    Multi-block groups pass through unchanged; their pairs are estimated just before verification.
    """

    def cluster_by_sketch(group: pa.Table) -> Iterator[tuple]:
        ids = group["doc_id"].to_numpy()
        loads = group["load"].to_numpy()
        for cluster in SetBlock(
            group["sketch"].to_numpy(), similarity, whole=False
        ).classes():
            min_id = ids[cluster].min()
            yield from ((min_id, ids[member], loads[member]) for member in cluster)

    sized_members = _with_block_counts(members)
    sketches = _filter_by_ids(representatives.select("doc_id", "sketch"), members)
    sketches = sized_members.filter("blocks = 1").join(sketches, "doc_id")
    prefiltered = map_groups(
        sketches, "hub", cluster_by_sketch, "hub long, doc_id long, load long"
    )
    return stored(
        prefiltered.unionByName(
            sized_members.filter("blocks > 1").drop("blocks")
        ).distinct()
    )


def _cluster_verified_candidates(
    candidates: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify candidates and return (``doc_id``, ``component``), omitting each component's root."""

    def find_edges(tile: pa.Table) -> Iterator[tuple]:
        chunks = slice_batches(tile.to_batches())
        shingle_sets = [
            hashes
            for chunk in chunks
            for hashes in similarity.shingle_sets(chunk["text"])
        ]
        nodes = tile["node"].to_numpy()
        for cluster in SetBlock(shingle_sets, similarity, whole=True).classes():
            min_node, *other_nodes = np.unique(nodes[cluster])
            yield from ((node, min_node) for node in other_nodes)

    def find_verified_components(tiles: DataFrame) -> DataFrame:
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", TEXT).filter(
            r"text RLIKE r'\S'"
        )
        tile_texts = tiles.join(_filter_by_ids(texts, candidates), "doc_id").select(
            "tile", "node", "text"
        )
        edges = map_groups(
            tile_texts.distinct(), "tile", find_edges, "node long, lesser long"
        )
        return find_connected_components(stored(edges))

    # Two independent hash splits connect a large group of near duplicates across its blocks.
    members = _with_block_counts(candidates)
    replicated = members.withColumn(
        "split", expr("explode(sequence(1, least(blocks, 2)))")
    )
    tile_sql = "xxhash64(hub, split, pmod(xxhash64(split, doc_id), blocks)) AS tile"
    components = find_verified_components(
        replicated.selectExpr(tile_sql, "doc_id", "doc_id AS node")
    )

    oversized_groups = members.filter("blocks > 1").join(components, "doc_id", "left")
    oversized_groups = stored(
        oversized_groups.withColumn("node", coalesce("component", "doc_id"))
    )
    if oversized_groups.isEmpty():
        return components
    merges = find_verified_components(_remaining_tiles(oversized_groups))
    component_mapping = merges.selectExpr("doc_id AS component", "component AS merged")
    return (
        join_skewed(components, component_mapping, "component", "left")
        .selectExpr("doc_id", "coalesce(merged, component) AS component")
        .unionByName(merges)
    )


def _remaining_tiles(oversized_groups: DataFrame) -> DataFrame:
    """Build tiles comparing documents outside a group's largest component with all its blocks."""
    group_stats = (
        oversized_groups.groupBy("hub", "node")
        .agg(expr("sum(load) AS load"))
        .groupBy("hub")
        .agg(
            expr("max(struct(load, node)).node AS largest"),
            expr(f"ceil((sum(load) - max(load)) / {_BLOCK_SHINGLES}) AS strips"),
        )
        .filter("strips > 0")
    )
    block_salt = "pmod(xxhash64(doc_id), blocks)"
    strip_salt = "pmod(xxhash64(doc_id), strips)"
    member_tiles = f"transform(sequence(0L, strips - 1), strip -> xxhash64(hub, strip, {block_salt}))"
    probe_tiles = f"transform(sequence(0L, blocks - 1), block -> xxhash64(hub, {strip_salt}, block))"
    tiles_sql = f"IF(node = largest, {member_tiles}, array_union({member_tiles}, {probe_tiles}))"
    members_with_stats = join_skewed(oversized_groups, group_stats, "hub")
    return members_with_stats.selectExpr(
        f"explode({tiles_sql}) AS tile", "doc_id", "node"
    )
