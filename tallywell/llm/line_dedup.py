"""Remove lines that are exact or near duplicates of an earlier line.

Near duplicates are found with a segment-partition edit-distance join, entirely in Spark SQL. Exact
duplicates are merged first. Each distinct line then probes a segment index, keyed by line length
and segment number, and text is fetched and verified only for lines that collide on some key.

Lines generated from one template all share a segment, which skews its bucket. Lines in skewed
buckets are split into many short pieces and reindexed by the rarest ones, which are the parts that
vary. Pairs are never materialized, since one earlier match is enough to mark a line as a duplicate:
buckets are partitioned into tiles, and each line is semi-joined to progressively more tiles until
it matches. A large cluster of near duplicates therefore takes linear time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.edit_distance import (
    MAX_EDITS,
    edit_distance,
    fixed_width,
    pair_sketch,
    piece_count,
    piece_probes,
    segment_probes,
    passes_sketch_filter,
)
from tallywell.llm.frames import join_results, document_key, fingerprint, let
from tallywell.llm.tiles import assign_tile
from tallywell.llm.workspace import Materializer, add_row_id, store, workspace

_PADDING = " \t\v\f\r"

# Growth factor per pass for the number of tiles that unmatched lines search in each bucket.
_WIDENING = 16


def remove_repeated_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 20, tile_lines: int = 2048
) -> DataFrame:
    """Remove each line that is within `edits` character edits of an earlier line of the input.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines are
    kept. Lines shorter than `min_length` characters require an exact match, since a few edits could
    make them match unrelated lines. Lines are ordered by `doc_id` (nulls last), then text hash,
    then position. Rows with the same id and text count as one document and get the same result.

    Replaces `text`. Adds `n_lines`, `n_exact` (exact duplicates removed), `n_near` (near duplicates
    removed) and `removed_lines` (zero-based line numbers). Null text has no lines and stays null;
    empty text has one blank line. The resulting text may be empty.
    """
    if not 0 <= edits <= MAX_EDITS or min_length <= 2 * edits:
        raise ValueError(
            f"edits must be from 0 to {MAX_EDITS}, and under half of min_length"
        )
    lines = _explode_lines(docs)
    with workspace(docs.sparkSession) as keep:
        distinct_lines = keep(_distinct_lines(lines, edits, min_length))
        candidates = keep(_candidates(distinct_lines, lines, edits, keep))
        near_duplicates = _near_earlier_lines(
            _assign_tiles(candidates, edits, tile_lines, keep), edits, keep
        )
        duplicate_lookup = keep(
            distinct_lines.join(
                near_duplicates.withColumn("near", F.lit(True)), "id", "left"
            )
            .filter(F.col("near") | (F.col("copies") > 1))
            .select("fingerprint", F.col("place").alias("first"), "near")
        )
        is_exact_duplicate = F.col("place") != F.col("first")
        removals = store(
            lines.drop("line")
            .join(duplicate_lookup, "fingerprint")
            .filter(is_exact_duplicate | F.col("near"))
            .groupBy("place.key")
            .agg(
                F.sort_array(F.collect_set("place.line_no")).alias("removed"),
                F.size(
                    F.collect_set(F.when(~is_exact_duplicate, F.col("place.line_no")))
                ).alias("n_near"),
            )
        )
    text = F.col("input.text")
    removed = F.coalesce("found.removed", F.array())
    n_near = F.coalesce("found.n_near", F.lit(0)).cast("long")
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    output_columns = {
        "text": F.when(F.size(removed) > 0, _remove_lines(text, removed)).otherwise(
            text
        ),
        "n_lines": F.coalesce(newline_count + 1, F.lit(0)).cast("long"),
        "n_exact": F.size(removed) - n_near,
        "n_near": n_near,
        "removed_lines": removed,
    }
    return join_results(docs, document_key(), removals, output_columns)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its `fingerprint` and sort key (`place`)."""
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "padded")
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key", "line_no")
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", exploded)
        .select(
            sort_key.alias("place"), F.btrim("padded", F.lit(_PADDING)).alias("line")
        )
        .filter(F.col("line") != "")
        .withColumn("fingerprint", fingerprint("line"))
    )


def _distinct_lines(lines: DataFrame, edits: int, min_length: int) -> DataFrame:
    """Return each distinct line's `id`, first `place`, `copies` and `probes`, without its text."""
    probes = segment_probes(F.col("wide"), edits)
    # Building the keys inside a `when` would prevent subexpression elimination and generate too
    # much code for the JVM to compile.
    probe_count = F.when(F.length("line") >= min_length, len(probes)).otherwise(0)
    with_probes = lines.withColumn("wide", fixed_width(F.col("line")))
    with_probes = with_probes.withColumn(
        "probes", F.slice(F.array(probes), 1, probe_count)
    )
    deduplicated = with_probes.groupBy("fingerprint").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("probes").alias("probes"),
    )
    return add_row_id(deduplicated, "id")


def _bucket_collisions(
    segments: DataFrame, probes: DataFrame, keep: Materializer
) -> DataFrame:
    """Return each `id` that collides with another, and the `buckets` where it collides."""
    index = segments.groupBy("bucket").agg(
        F.min("id").alias("owner"), F.count("*").alias("size")
    )
    hits = probes.join(keep(index), "bucket").filter("size > 1 OR id != owner")
    collisions = hits.select("bucket", F.explode(F.array("id", "owner")).alias("id"))
    return collisions.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))


def _candidates(
    distinct_lines: DataFrame, lines: DataFrame, edits: int, keep: Materializer
) -> DataFrame:
    """Return colliding lines as `id`, `own` (place, text and sketch), `segments` and `buckets`."""
    distinct_lines = distinct_lines.withColumn(
        "segments", F.slice("probes", 1, edits + 1)
    )
    collisions = _bucket_collisions(
        _explode_buckets(distinct_lines, "segments"),
        _explode_buckets(distinct_lines, "probes"),
        keep,
    )
    with_positions = keep(
        collisions.join(distinct_lines.select("id", "place", "segments"), "id")
    )
    with_text = (
        lines.select("place", "line")
        .join(with_positions, "place")
        .dropDuplicates(["id"])
    )
    line_struct = F.struct("place", "line", pair_sketch(F.col("line")).alias("sketch"))
    return with_text.select("id", line_struct.alias("own"), "segments", "buckets")


def _refine_by_rare_pieces(
    candidates: DataFrame, edits: int, keep: Materializer
) -> DataFrame:
    """Recompute `_candidates` among these lines, using each line's rarest pieces as `segments`."""
    lines = candidates.select("id", fixed_width(F.col("own.line")).alias("wide"))
    piece_indices = F.sequence(F.lit(0), piece_count(F.col("wide"), edits) - 1)
    probes = piece_probes(F.col("wide"), F.col("piece"), edits)
    pieces = lines.withColumn("piece", F.explode(piece_indices))
    piece_buckets = pieces.select("id", probes[0].alias("bucket"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    counts_by_line = piece_buckets.join(
        keep(piece_buckets.groupBy("bucket").count()), "bucket"
    ).groupBy("id")
    rarest_pieces = keep(
        counts_by_line.agg(F.slice(rarest_first, 1, edits + 1).alias("segments"))
    )
    with_probes = pieces.withColumn("probes", F.array(probes))
    collisions = _bucket_collisions(
        _explode_buckets(rarest_pieces, "segments"),
        _explode_buckets(with_probes, "probes"),
        keep,
    )
    return keep(
        candidates.select("id", "own").join(rarest_pieces, "id").join(collisions, "id")
    )


def _explode_buckets(lines: DataFrame, keys: str) -> DataFrame:
    return lines.select("id", F.explode(keys).alias("bucket"))


def _assign_tiles(
    candidates: DataFrame, edits: int, tile_lines: int, keep: Materializer
) -> DataFrame:
    """Return one row per line and `bucket`, with its `tile` and the number of tiles to `search`.

    Lines indexed under a bucket occupy its first tiles. Probe-only lines search just those tiles.
    """

    def build_bucket_members(lines: DataFrame) -> DataFrame:
        bucket_rows = lines.select(
            "id", "own", "segments", F.explode("buckets").alias("bucket")
        )
        is_indexed = F.array_contains("segments", F.col("bucket"))
        n_index_tiles, n_probe_tiles = (
            F.ceil(F.count_if(condition) / tile_lines)
            for condition in (is_indexed, ~is_indexed)
        )
        tile_counts = bucket_rows.groupBy("bucket").agg(
            n_index_tiles.alias("front"), n_probe_tiles.alias("back")
        )
        n_index_tiles = F.col("front")
        n_probe_tiles = F.col("back")
        tile = F.when(is_indexed, assign_tile("id", n_index_tiles)).otherwise(
            n_index_tiles + assign_tile("id", n_probe_tiles)
        )
        n_search_tiles = F.when(is_indexed, n_index_tiles + n_probe_tiles).otherwise(
            n_index_tiles
        )
        tile_columns = {
            "tile": tile,
            "search": n_search_tiles,
            "crowded": F.greatest(n_index_tiles, n_probe_tiles) > 1,
        }
        with_tiles = bucket_rows.join(keep(tile_counts), "bucket").withColumns(
            tile_columns
        )
        return keep(with_tiles.select("id", "own", "bucket", *tile_columns))

    coarse_members = build_bucket_members(candidates)
    if coarse_members.filter("crowded").isEmpty():
        return coarse_members
    skewed_candidates = keep(
        candidates.join(coarse_members.filter("crowded"), "id", "semi")
    )
    return coarse_members.filter("NOT crowded").union(
        build_bucket_members(_refine_by_rare_pieces(skewed_candidates, edits, keep))
    )


def _near_earlier_lines(
    members: DataFrame, edits: int, keep: Materializer
) -> DataFrame:
    """Return the `id` of each line within `edits` of an earlier line in one of its buckets."""
    own, other = F.col("own"), F.col("other")
    passes_prefilter = passes_sketch_filter(own.sketch, other.sketch, edits) & (
        other.place < own.place
    )
    within_distance = edit_distance(own.line, other.line, edits) <= edits
    same_tile = (F.col("bucket") == F.col("of")) & (
        F.col("searched") == F.col("other_tile")
    )
    join_condition = same_tile & F.when(passes_prefilter, within_distance).otherwise(
        False
    )

    matched_ids = members.select("id").limit(0)
    start_tile = 0
    max_tiles = members.agg(F.max("search")).first()[0] or 0
    while start_tile < max_tiles:
        end_tile = max(start_tile * _WIDENING, 2)
        tiles = members.filter(F.col("tile").between(start_tile, end_tile - 1))
        tiles = tiles.select("own", "bucket", "tile").toDF("other", "of", "other_tile")
        search_tile = F.explode(
            F.sequence(F.lit(start_tile), F.least("search", F.lit(end_tile)) - 1)
        )
        unmatched = members.filter(F.col("search") > start_tile).join(
            matched_ids, "id", "anti"
        )
        new_matches = unmatched.withColumn("searched", search_tile).join(
            tiles, join_condition, "semi"
        )
        matched_ids = matched_ids.union(keep(new_matches.select("id").distinct()))
        start_tile = end_tile
    return matched_ids


def _remove_lines(text: Column, removed: Column) -> Column:
    """Return `text` without the lines whose zero-based numbers are in `removed`."""

    def filter_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.transform(retained_indices, lambda i: lines[i])

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
