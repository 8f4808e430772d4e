"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Texts with identical words are deduplicated into one node, so a million copies cost the same as
   one.
2. Nodes are shuffled by band hash, and nodes that share a hash form a bucket.
3. Buckets with the same minimum node (the anchor) are merged into a group. Near-duplicates share
   many bands, so each text is shuffled once or twice instead of once per band.
4. Large groups are split into blocks, and each pair of blocks forms a tile of bounded size. A task
   verifies the tile's candidate pairs against their full n-gram sets. A pair counts only in the
   group of its first matching band, so pairs are never materialised, shuffled or deduplicated.
5. Each tile emits one row per node, with its link count and one link that preserves connectivity.

Counting a group's links requires all of its tiles. Clustering alone needs far fewer: each block is
first compared with itself and the anchor, and only texts still disconnected from the anchor are
compared with the rest.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import batches as arrow
from touchline.llm.corpus import (
    DOC_KEY_DDL,
    doc_key,
    join_texts,
    pack_rows,
    checkpoint_rows,
)
from touchline.llm.minhash import Banding, ngram_hashes, pairwise_jaccard
from touchline.operators.components import connected_components
from touchline.operators.joins import lookup

# Approximate upper bound on n-grams per block, regardless of text length.
_BLOCK_NGRAMS = 500_000
_TILE_KEYS = ("anchor", "low_block", "high_block")

Verifier = Callable[[DataFrame], DataFrame]


def similarity_join(documents: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each row of `documents`.

    Two documents are linked if their sets of word `n`-grams (default 5) have a Jaccard similarity
    of at least `threshold` (default 0.8). A pair exactly at the threshold is found with probability
    `recall` (default 0.9999), and more similar pairs with higher probability. Pairs below the
    threshold are never linked. `n_links` counts the other rows linked to a row, including exact
    copies and duplicate rows. A cluster (class) is a connected component of the link graph,
    identified by its minimum non-null id. `block_rows` (default 1024) limits how many texts a task
    compares at once and does not affect the result.

    A text with fewer than `n` words is linked to texts with the same words, and a text with no
    words to its exact copies. Null text is treated as empty.
    """
    clusters = _cluster_documents(documents, _find_all_links, **options)
    class_id = F.col("first.doc_id").alias("class_id")
    return clusters.select("doc.doc_id", class_id, "class_size", "n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep only the canonical (minimum id) row per `similarity_join` cluster, with all columns."""
    clusters = _cluster_documents(documents, _find_spanning_links, **options)
    duplicates = clusters.filter(F.col("doc") != F.col("first")).select("doc")
    canonical = join_texts(
        pack_rows(documents), checkpoint_rows(duplicates.distinct()), "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return (
        canonical.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")
    )


def _cluster_documents(
    documents: DataFrame,
    find_links: Callable[[DataFrame, Column, Verifier], DataFrame],
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each `doc` with its canonical document (`first`), `class_size` and `n_links` found."""
    texts = documents.select(doc_key(), "text")
    signature_fn = partial(
        _compute_signatures, n=n, banding=Banding.for_recall(threshold, recall)
    )
    signatures = checkpoint_rows(
        texts.mapInArrow(
            signature_fn,
            f"{DOC_KEY_DDL}, digest binary, ngrams long, bands array<long>",
        )
    )
    deduplicated = signatures.groupBy("digest").agg(
        _min_doc_key("doc").alias("doc"),
        F.count("*").alias("copies"),
        F.first("ngrams").alias("ngrams"),
        F.first("bands").alias("bands"),
    )
    nodes = checkpoint_rows(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    members = checkpoint_rows(_group_members(nodes)).join(nodes.drop("digest"), "node")
    member_texts = join_texts(texts, members.select("doc").distinct(), "left_semi")
    members = checkpoint_rows(
        members.join(member_texts.dropDuplicates(["doc"]), "doc").drop("doc")
    )
    verify = partial(_verify_tiles, n=n, threshold=threshold)
    links = find_links(members, _num_blocks(block_rows), verify)

    clustered = lookup(
        signatures.select("doc", "digest"),
        _assign_clusters(nodes, links),
        "digest",
        "left",
    )
    return clustered.select(
        "doc",
        F.coalesce("first", "doc").alias("first"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _min_doc_key(doc: str) -> Column:
    return F.min(F.struct(F.col(doc)["doc_id"].isNull(), doc))[doc]


def _group_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes in each `anchor` group, with a bitmask of the bands that put them in it."""
    band_keys = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    buckets = band_keys.groupBy("key").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    collisions = lookup(band_keys, buckets.filter("size > 1").drop("size"), "key")
    band_mask = F.bit_or(F.expr("shiftleft(1L, band)")).alias("group_bands")
    return collisions.groupBy("anchor", "node").agg(band_mask)


def _num_blocks(block_rows: int) -> Column:
    """Return an aggregate expression for the number of blocks to split a group into."""
    group_size = F.count("*")
    # A medium-sized group would fit in fewer blocks, but would then become a straggler task.
    by_parallelism = F.least(group_size * 8 / block_rows, F.lit(16))
    by_length = F.least(F.sum("ngrams") / _BLOCK_NGRAMS, group_size)
    return F.ceil(F.greatest(group_size / block_rows, by_length, by_parallelism))


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _all_block_ids(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def _find_all_links(members: DataFrame, blocks: Column, verify: Verifier) -> DataFrame:
    """Find all links by comparing every pair of blocks within each group."""
    placed = lookup(
        members, members.groupBy("anchor").agg(blocks.alias("blocks")), "anchor"
    )
    other_blocks = F.explode(_all_block_ids(F.col("blocks")))
    return verify(
        placed.withColumn("block", _assign_block("blocks")).withColumn(
            "other", other_blocks
        )
    )


def _find_spanning_links(
    members: DataFrame, blocks: Column, verify: Verifier
) -> DataFrame:
    """Find enough links to give the same clusters as `_find_all_links`; some may count twice."""
    block_counts = members.groupBy("anchor").agg(blocks.alias("blocks"))
    placed = lookup(members, block_counts, "anchor").withColumn(
        "group_bands", F.lit(-1).cast("long")
    )
    is_anchor = F.col("node") == F.col("anchor")
    block_ids = F.when(is_anchor, _all_block_ids(F.col("blocks"))).otherwise(
        F.array(_assign_block("blocks"))
    )
    intra_block_links = verify(
        placed.withColumn("block", F.explode(block_ids)).selectExpr(
            "*", "block AS other"
        )
    )

    connected = intra_block_links.filter("hub = anchor AND node != anchor").select(
        "anchor", "node", "hub"
    )
    large_groups = placed.filter("blocks > 1").join(
        connected, ["anchor", "node"], "left"
    )
    is_disconnected = F.isnull("hub") & ~is_anchor
    outer_counts = (
        large_groups.filter(is_disconnected)
        .groupBy("anchor")
        .agg(blocks.alias("outer"))
    )
    block = F.when(is_disconnected, _assign_block("outer")).otherwise(
        F.col("outer") + _assign_block("blocks")
    )
    other_blocks = F.explode(
        _all_block_ids(
            F.col("outer") + F.when(is_disconnected, F.col("blocks")).otherwise(0)
        )
    )
    second_pass = (
        lookup(large_groups, outer_counts, "anchor")
        .withColumn("block", block)
        .withColumn("other", other_blocks)
    )
    return intra_block_links.unionByName(verify(second_pass))


def _verify_tiles(placed: DataFrame, n: int, threshold: float) -> DataFrame:
    """Repartition members by their (`block`, `other`) tile, verify it and checkpoint the links."""
    tiles = placed.select(
        "anchor",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        *("block", "node", "copies", "bands", "group_bands", "text"),
    )
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    verify = partial(_verify_candidates, n=n, threshold=threshold)
    return checkpoint_rows(
        sorted_tiles.mapInArrow(verify, "anchor long, node long, hub long, links long")
    )


def _assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster and link count, keyed by `digest`, of texts with a duplicate or a link."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "digest", "doc", "copies").join(
        degrees, "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    linked = checkpoint_rows(
        linked.withColumn("n_links", n_links).filter("n_links > 0")
    )
    components = connected_components(
        linked.select("node"), links.select("node", "hub")
    )
    clustered = linked.join(components, "node")
    clusters = clustered.groupBy("component").agg(
        _min_doc_key("doc").alias("first"), F.sum("copies").alias("class_size")
    )
    return lookup(clustered, clusters, "component").select(
        "digest", "first", "class_size", "n_links"
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in arrow.split_text_batches(batches):
        ngrams, offsets = ngram_hashes(arrow.strings(batch["text"]), n)
        digests = [
            xxhash.xxh3_128_digest(ngrams[start:stop])
            for start, stop in pairwise(offsets)
        ]
        bands = arrow.matrix_to_lists(banding.keys(ngrams, offsets))
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": digests,
                "ngrams": np.diff(offsets),
                "bands": bands,
            }
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in arrow.rebatch_by_group(
        arrow.split_text_batches(batches), *_TILE_KEYS
    ):
        ngram_sets = []
        for rows in arrow.slice_by_size(pc.binary_length(batch["text"])):
            ngrams, offsets = ngram_hashes(arrow.strings(batch["text"][rows]), n)
            ngram_sets += [
                _distinct(ngrams[start:stop]) for start, stop in pairwise(offsets)
            ]
        results = np.hstack(
            [_verify_tile(batch[tile], ngram_sets[tile], threshold) for tile in tiles]
        )
        yield pa.record_batch(list(results), names=["anchor", "node", "hub", "links"])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _verify_tile(
    tile: pa.RecordBatch, ngram_sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the anchor, id, minimum connected node (hub) and link count of each linked node."""
    block, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    left = np.flatnonzero(block == tile["low_block"].to_numpy())
    right = np.flatnonzero(block == tile["high_block"].to_numpy())

    bands = arrow.lists_to_matrix(tile["bands"])
    band_matches = bands[left, None] == bands[right]
    first_match_in_group = (
        tile["group_bands"].to_numpy()[left, None] >> band_matches.argmax(axis=2) & 1
        == 1
    )
    linked = band_matches.any(axis=2) & first_match_in_group & (left[:, None] != right)
    if linked.any():
        linked &= pairwise_jaccard(ngram_sets, left, right) >= threshold

    link_counts = np.zeros_like(copies)
    link_counts[left], link_counts[right] = (
        linked @ copies[right],
        copies[left] @ linked,
    )
    hubs = nodes.copy()
    prev_hubs = None
    sentinel = np.iinfo(np.int64).max
    while not np.array_equal(hubs, prev_hubs):
        prev_hubs = hubs.copy()
        for side, other_side, edges in ((left, right, linked), (right, left, linked.T)):
            neighbour_min = np.where(edges, hubs[other_side], sentinel).min(
                axis=1, initial=sentinel
            )
            hubs[side] = np.minimum(hubs[side], neighbour_min)
    return np.array([tile["anchor"].to_numpy(), nodes, hubs, link_counts])[
        :, link_counts > 0
    ]
