"""Group near-duplicate documents using MinHash LSH with tensored banding.

Each document gets a few short bands of minhashes, and every pair of bands forms a hash table key
(Andoni and Indyk, 2006). 24 bands of 4 rows thus give 276 tables of 8 rows from 96 minhashes
instead of 2,208. A band unique to one document cannot be part of a shared key, so most documents
produce no keys.

Documents that share a key are candidates and are verified on their full shingle sets. Buckets with
the same leader are verified together, so each text is shuffled a few times rather than once per
table, and each task returns a spanning forest instead of all pairs. Large groups are split into
tiles that share one central document. Members connected to it are not compared with each other
again. Members with too many unique shingles, as in a group that only shares a passage, are pruned
from further comparisons. Only the remaining members take superlinear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import (
    offsets_from_sizes,
    dictionary,
    group_sums,
    is_first,
    odd_constants,
    scoped_hashes,
    mix64,
    to_struct_array,
)
from tallywell.llm.components import sort_by_vertex, component_roots, vertex
from tallywell.llm.frames import join_results, fingerprint, type_of, with_text_results
from tallywell.llm.gram_counts import (
    BLOCK_BYTES,
    Block,
    all_grams,
    bucket_count,
    map_blocks,
    total_words,
    word_blocks,
)
from tallywell.llm.tiles import (
    TILE_PAIR,
    apply_per_tile,
    pair_tiles,
    split_tile_pair,
    assign_tile,
)
from tallywell.llm.words import WHITE_SPACE, Words, split_words
from tallywell.llm.workspace import Materializer, add_row_id, store, workspace

# Each document counts as at least this many shingles when sizing tiles, to bound rows per tile.
_MIN_LOAD = 256

# Groups smaller than this fraction of a tile are combined into batches of about that size.
_BATCH_LOAD = 0.125


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 6 in 100,000 at similarity 0.8, and less
    than one in a million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        has_valid_sizes = (
            self.shingle_words >= 1 and self.band_rows >= 1 and self.bands >= 2
        )
        if not (has_valid_sizes and 0 < self.threshold <= 1):
            raise ValueError(
                "MinHash needs words, rows, two bands and a threshold up to 1"
            )

    def reached_by(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic.

        The sizes may be numbers, arrays or columns.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return denominator * intersection_size >= numerator * union_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words = split_words(pc.ascii_lower(texts))
        starts = np.flatnonzero(words.fits(self.shingle_words) | (words.place == 0))
        row_ids = words.row[starts]
        hashes = words.run_hashes(
            starts, np.minimum(words.sizes, self.shingle_words)[row_ids]
        )
        distinct_mask = is_first(dictionary(scoped_hashes(hashes, row_ids))[1])
        return hashes[distinct_mask], np.bincount(
            row_ids[distinct_mask], minlength=len(texts)
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's `n_shingles` and `bands`. Band hashes are salted by band index."""
        hashes, sizes = self.shingles(texts)
        values = hashes.astype(np.uint32)
        starts = offsets_from_sizes(sizes)[:-1][sizes > 0]
        multipliers = odd_constants(self.bands * self.band_rows, self.seed).astype(
            np.uint32
        )
        bands = np.repeat(
            odd_constants(self.bands, self.seed + 1)[:, None], len(starts), axis=1
        )
        for hash_index, multiplier in enumerate(multipliers):
            band = hash_index // self.band_rows
            bands[band] = mix64(
                bands[band] + np.minimum.reduceat(values * multiplier, starts)
            )
        offsets = offsets_from_sizes((sizes > 0) * self.bands).astype(np.int32)
        signatures = pa.ListArray.from_arrays(offsets, bands.T.ravel().view(np.int64))
        return to_struct_array(n_shingles=sizes, bands=signatures)

    def roots(
        self, rows: pa.Table, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Verify the pairs in `pair_mask` that share an LSH key.

        Returns the smallest row index in each row's connected component.
        """
        bands = (
            rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, self.bands)
        )
        n_matching_bands = np.zeros(pair_mask.shape, np.uint16)
        for band in bands.T:
            n_matching_bands += band[left, None] == band[right]
        candidates = pair_mask & (n_matching_bands >= 2)

        hashes, sizes = self.shingles(rows["text"].combine_chunks())
        vocabulary, shingle_ids = dictionary(hashes)
        shingle_sets = np.split(
            shingle_ids.astype(np.intp), offsets_from_sizes(sizes)[1:-1]
        )
        roots = np.arange(len(rows))
        in_current = np.zeros(len(vocabulary), bool)
        for current, is_candidate in zip(left, candidates, strict=True):
            others = right[is_candidate & (roots[right] != roots[current])]
            if len(others):
                in_current[shingle_sets[current]] = True
                is_shared = in_current[
                    np.concatenate([shingle_sets[other] for other in others])
                ]
                in_current[shingle_sets[current]] = False
                overlap = group_sums(is_shared, offsets_from_sizes(sizes[others]))
                matches = others[
                    self.reached_by(overlap, sizes[current] + sizes[others] - overlap)
                ]
                roots_to_merge = roots[np.append(matches, current)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots


def group_near_duplicates(
    docs: DataFrame, rule: MinHash = MinHash(), tile_shingles: int = 250_000
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Adds `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether the
    row has that id).

    Two documents are connected if the Jaccard similarity of their shingle sets meets the threshold.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Null or blank text has no shingles and matches nothing.

    Null ids sort last, so such a row is kept only if all ids in its group are null. Rows that share
    the smallest id are all marked as kept; `drop_near_duplicates` keeps only one.
    """
    doc_id = F.col("input.doc_id")
    component_id = F.when(
        F.col("found.n_shingles") > 0, F.col("found.root.id")
    ).otherwise(doc_id)
    result_columns = {
        "n_shingles": F.col("found.n_shingles"),
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
    }
    return join_results(
        docs,
        fingerprint("text"),
        _text_roots(docs, rule, tile_shingles),
        result_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHash = MinHash(), tile_shingles: int = 250_000
) -> DataFrame:
    """Return exactly one row per `group_near_duplicates` group, with the input columns.

    Ties between different texts with the smallest id are broken by hash. Rows with null or blank
    text are deduplicated only by id and text.

    This shuffles the rows once, keyed on both id and text, so copies of a text are spread across
    tasks and duplicate rows are combined map-side.
    """
    roots = _text_roots(docs, rule, tile_shingles).filter(
        F.col("root.key") == F.col("key")
    )
    representatives = roots.select(fingerprint("root.id", "key").alias("document"))
    dedup_key = fingerprint("doc_id", fingerprint("text")).alias("document")
    distinct_docs = docs.select(dedup_key, F.struct("*").alias("input")).dropDuplicates(
        ["document"]
    )
    flagged = distinct_docs.join(
        representatives.withColumn("chosen", F.lit(True)), "document", "left"
    )
    has_words = F.coalesce("input.text", F.lit("")).rlike(f"[^{WHITE_SPACE}]")
    return flagged.filter(F.col("chosen") | ~has_words).select("input.*")


def _text_roots(docs: DataFrame, rule: MinHash, tile_shingles: int) -> DataFrame:
    """Return the fingerprint (`key`), `n_shingles` and component `root` of each distinct text."""
    texts = docs.select("doc_id", "text", fingerprint("text").alias("key"))
    signatures = with_text_results(
        texts, rule.sign, "n_shingles long, bands array<long>"
    )
    deduplicated = signatures.groupBy("key", "n_shingles", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    with workspace(docs.sparkSession) as keep:
        doc_vertex = vertex("doc_id", F.col("key"))
        nodes = keep(
            add_row_id(deduplicated.select(doc_vertex, "n_shingles", "bands"), "node")
        )
        candidates = keep(
            nodes.join(_candidate_groups(_table_keys(nodes, keep), keep), "node")
        )
        with_text = (
            texts.select(doc_vertex, "text")
            .join(candidates, "vertex")
            .dropDuplicates(["node"])
        )
        members = keep(with_text).select("*", F.inline("groups")).drop("groups")
        roots = component_roots(
            _verified_links(members, rule, tile_shingles, keep), keep
        )
        with_roots = nodes.join(roots, "vertex", "left")
        root = F.coalesce("root", "vertex").alias("root")
        return store(with_roots.select("vertex.key", "n_shingles", root))


def _table_keys(nodes: DataFrame, keep: Materializer) -> DataFrame:
    """Return one LSH `bucket` per `node` and band pair, skipping bands unique to the node."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared_bands = keep(bands.groupBy("band").count().filter("count > 1"))
    bands_by_node = bands.join(shared_bands, "band", "semi").groupBy("node")
    bands_by_node = keep(
        bands_by_node.agg(F.sort_array(F.collect_list("band")).alias("bands"))
    )
    exploded = bands_by_node.select("*", F.posexplode("bands").alias("number", "first"))
    band_pairs = exploded.withColumn("second", F.explode(F.slice("bands", 1, "number")))
    return band_pairs.select("node", F.xxhash64("first", "second").alias("bucket"))


def _candidate_groups(keys: DataFrame, keep: Materializer) -> DataFrame:
    """Return each candidate `node` with its `groups` and its number of `collisions` in each.

    A bucket's leader is its smallest node. The bucket is assigned to the group of the smallest
    node that its leader collides with.
    """
    buckets = keys.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_keys = keys.join(keep(buckets.filter("size > 1")), "bucket")
    node_leaders = keep(
        shared_keys.groupBy("node", "leader").agg(F.sum("size").alias("collisions"))
    )
    leader_groups = keep(
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "group")
    )
    members = (
        node_leaders.join(leader_groups, "leader")
        .repartition("node")
        .groupBy("node", "group")
    )
    members = members.agg(F.sum("collisions").alias("collisions"))
    groups = F.collect_list(F.struct("group", "collisions"))
    return members.groupBy("node").agg(groups.alias("groups"))


def _tile_load(tile_shingles: int) -> Column:
    """Return an aggregate expression for the fractional number of tiles the documents fill."""
    return F.sum(F.greatest("n_shingles", F.lit(_MIN_LOAD))) / tile_shingles


def _plan_tiles(
    members: DataFrame, tile_shingles: int, keep: Materializer
) -> DataFrame:
    """Return the number of `tiles`, their shared `centre` node and the `batch` for each `group`.

    Most groups are very small. Verifying them in batches finds the same edges and is much cheaper
    than one call per group.
    """
    centre = F.max_by("node", "collisions").alias("centre")
    groups = keep(
        members.groupBy("group").agg(_tile_load(tile_shingles).alias("load"), centre)
    )
    is_small = F.col("load") < _BATCH_LOAD
    n_batches = (
        groups.filter(is_small).agg(F.ceil(F.sum("load") / _BATCH_LOAD)).first()[0] or 1
    )
    batch = F.when(is_small, -1 - assign_tile("group", F.lit(n_batches))).otherwise(
        F.col("group")
    )
    return groups.select(
        "group", F.ceil("load").alias("tiles"), "centre", batch.alias("batch")
    )


def _verified_links(
    members: DataFrame, rule: MinHash, tile_shingles: int, keep: Materializer
) -> DataFrame:
    """Verify each group's candidates and return edges that span the resulting components."""
    members = members.join(_plan_tiles(members, tile_shingles, keep), "group")
    edge_schema = (
        f"vertex {type_of(members, 'vertex')}, root {type_of(members, 'vertex')}"
    )

    def verify_tile(rows: pa.Table) -> pa.Table:
        rows, indices = sort_by_vertex(rows), np.arange(len(rows))
        roots = rule.roots(rows, indices, indices, indices[:, None] < indices)
        in_centre_component = (
            roots == roots[pc.index(rows["node"], rows["centre"][0]).as_py()]
        )
        result = rows.select(["group", "node", "n_shingles", "tiles", "vertex"])
        result = result.append_column("root", rows["vertex"].take(roots))
        return result.append_column("central", pa.array(in_centre_component))

    def verify_tile_pair(rows: pa.Table) -> pa.Table:
        rows = sort_by_vertex(rows)
        roots = rule.roots(rows, *split_tile_pair(rows))
        edges = pa.table({"vertex": rows["vertex"], "root": rows["vertex"].take(roots)})
        return edges.filter(roots != np.arange(len(rows)))

    node_tile = assign_tile("node", F.col("tiles"))
    centre_tiles = F.when(
        F.col("node") == F.col("centre"), F.sequence(F.lit(0), F.col("tiles") - 1)
    )
    tiled = members.withColumn(
        "tile", F.explode(centre_tiles.otherwise(F.array(node_tile)))
    )
    schema = f"group long, node long, n_shingles long, tiles long, {edge_schema}, central boolean"
    tile_results = keep(apply_per_tile(tiled, ["batch", "tile"], verify_tile, schema))
    edges = tile_results.select("vertex", "root")

    multi_tile_members = tile_results.filter("tiles > 1").select(
        "group", "node", "n_shingles", "central"
    )
    if multi_tile_members.filter("NOT central").isEmpty():
        return edges
    n_shingles = F.col("n_shingles")
    candidates = multi_tile_members.join(
        _unshared_shingles(members.filter("tiles > 1"), rule, keep), "node"
    )
    candidates = keep(
        candidates.filter(rule.reached_by(n_shingles - F.col("unshared"), n_shingles))
    )
    tiles_needed = F.ceil(_tile_load(tile_shingles)).alias("open_tiles")
    unresolved_groups = (
        candidates.filter("NOT central").groupBy("group").agg(tiles_needed)
    )
    remaining_candidates = keep(
        candidates.select("group", "node", "central").join(
            keep(unresolved_groups), "group"
        )
    )
    in_centre_component = F.col("central")
    unresolved_tiles = F.col("open_tiles")
    tile_pairs = pair_tiles(
        members.join(remaining_candidates, ["group", "node"]),
        tile=F.when(in_centre_component, unresolved_tiles + node_tile).otherwise(
            assign_tile("node", unresolved_tiles)
        ),
        partners=F.when(in_centre_component, unresolved_tiles).otherwise(
            unresolved_tiles + F.col("tiles")
        ),
    )
    return edges.union(
        apply_per_tile(tile_pairs, ["group", *TILE_PAIR], verify_tile_pair, edge_schema)
    )


def _unshared_shingles(
    members: DataFrame, rule: MinHash, keep: Materializer
) -> DataFrame:
    """Count, for each `node`, the shingles that occur exactly once across `members`."""
    texts = members.select(F.col("node").alias("doc_id"), "text").dropDuplicates(
        ["doc_id"]
    )
    blocks = keep(word_blocks(texts, BLOCK_BYTES, pc.ascii_lower))
    shingles = all_grams(
        rule.shingle_words, bucket_count(total_words(blocks), BLOCK_BYTES)
    )

    def count_unshared(block: Block, words: Words) -> Iterator[pa.RecordBatch]:
        starts, repeat_counts = shingles.counts_in(block, words)
        nodes = block["keys"].flatten().field("doc_id")
        unshared = np.bincount(
            words.row[starts[repeat_counts == 0]], minlength=len(nodes)
        )
        yield pa.record_batch({"node": nodes, "unshared": unshared})

    with_counts = blocks.join(keep(shingles.repeats(blocks)), "block", "left")
    return map_blocks(with_counts, count_unshared, "node long, unshared long")
