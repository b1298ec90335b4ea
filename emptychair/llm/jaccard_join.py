"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Identical sets are deduplicated, keeping the smallest id. Sets with too few shared shingles to match are pruned.
2. The remaining sets are sorted by MinHash to co-locate similar ones, and split into *tiles* of bounded size.
   Each tile is indexed in a prefix tree and self-joined, which finds nearly all matches.
3. Two matching sets must share a token in their *prefixes* (their rarest tokens). A set therefore probes another
   tile only if it shares a prefix token with a set there and the two are not yet known to be connected.

A near-duplicate cluster of any size is connected with a few probes per tile, without enumerating all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    log1p,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from emptychair.functions.draws import DEFAULT_SEED, uniform
from emptychair.llm.arrays import (
    lengths_to_offsets,
    lists,
    column_to_numpy,
    offsets_to_segment_ids,
    find_run_offsets,
    segment_sums,
)
from emptychair.llm.components import local_connected_components, connected_components
from emptychair.llm.corpus import Corpus
from emptychair.llm.prefix_tree import PrefixTree, TokenSets
from emptychair.llm.shingles import compute_set_digests, find_shared_tokens
from emptychair.operators.frames import null_safe_join
from emptychair.workspace import keeps_only_result, store

TILE_TOKENS = 1 << 17
TILE_SETS = 256
_SETS_PER_PROBE_GROUP = 64


@keeps_only_result
def jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = False,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles of
    ``width`` words, or a single shingle of all its words if it is shorter. Two documents match if their intersection
    is at least ``percent`` percent of their union. Documents with no words never match, not even each other.

    ``count_links`` adds ``n_links``, the number of direct matches. This requires comparing all tiles of a
    near-duplicate cluster, so the cost becomes quadratic in the number of distinct texts per cluster.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    corpus = Corpus.of(docs)
    digests = store(compute_set_digests(corpus, width))
    by_digest = digests.filter("size > 0").groupBy("size", "high", "low")
    distinct_sets = store(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    tiled = store(
        _join_within_tiles(
            _build_candidate_sets(corpus, distinct_sets, width, percent),
            percent,
            tile_sets,
        )
    )
    prefixes = store(_get_cross_tile_prefixes(tiled))

    if count_links:
        cross_tile_links = store(
            _probe_tiles(tiled, _build_forward_probes(prefixes), percent)
        )
        roots = connected_components(cross_tile_links.select("leader", "other"))
        link_counts = tiled.select("doc_id", "leader", "n_links").unionByName(
            cross_tile_links.drop("other")
        )
        members = link_counts.groupBy("doc_id", "leader").agg(
            F.sum("n_links").alias("n_links")
        )
    else:
        roots = _connect_tiles(tiled, prefixes, percent)
        members = tiled.select("doc_id", "leader")

    components = distinct_sets.join(
        _resolve_leaders(members, roots), "doc_id", "left"
    ).withColumnRenamed("doc_id", "original")
    return null_safe_join(digests, components, ["size", "high", "low"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader, original, doc_id) AS component_id",
        *["coalesce(n_links, copies - 1, 0) AS n_links"] * count_links,
    )


def _build_candidate_sets(
    corpus: Corpus, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return sorted ``tokens`` and a weighted MinHash ``anchor`` for each set with enough shared shingles to match."""
    shared_tokens = find_shared_tokens(corpus, width).repartition("doc_id")
    tokens = shared_tokens.groupBy("doc_id", "rarity", "token").agg(
        F.sum("weight").alias("weight")
    )
    sets = tokens.groupBy("doc_id").agg(
        sort_array(collect_list(struct("rarity", "token", "weight"))).alias("tokens"),
        min_by(
            "token", -log1p(-uniform(DEFAULT_SEED, "anchor", "token")) / col("weight")
        ).alias("anchor"),
        F.sum("weight").alias("shared"),
    )
    sets_with_sizes = sets.join(
        distinct_sets.select("doc_id", "size", "copies"), "doc_id"
    )
    return sets_with_sizes.filter(f"100 * shared >= {percent} * size").drop("shared")


def _join_within_tiles(sets: DataFrame, percent: int, tile_sets: int) -> DataFrame:
    """Split the sets into tiles and self-join each tile.

    Adds each set's ``tile``, the ``load`` it contributes, and its tile-local ``n_links`` and component ``leader``.
    ``prefix`` lists the tokens where an overlap can start, and ``affords`` the largest set size that can match at each.
    """

    def join_tile(rows: pa.Table) -> pa.Table:
        doc_ids = column_to_numpy(rows, "doc_id")
        tile = TokenSets.of(rows)
        probe_idx, build_idx = PrefixTree(rows).join(rows, percent)
        remaining = tile.remaining()
        sizes = tile.sizes[offsets_to_segment_ids(tile.bounds)]
        in_prefix = 100 * remaining >= percent * sizes
        prefix_offsets = lengths_to_offsets(segment_sums(in_prefix, tile.bounds))
        added_columns = {
            "tile": np.full(len(doc_ids), doc_ids[0]),
            "leader": doc_ids[
                local_connected_components(len(doc_ids), probe_idx, build_idx)
            ],
            "n_links": np.bincount(
                probe_idx, column_to_numpy(rows, "copies")[build_idx], len(doc_ids)
            ).astype(np.int64),
            "prefix": lists(tile.tokens[in_prefix], prefix_offsets),
            "affords": lists(
                ((100 + percent) * remaining // percent - sizes)[in_prefix],
                prefix_offsets,
            ),
        }
        # Shingles unique to a set have no tokens, so the set may not have matched itself.
        added_columns["n_links"] += (
            column_to_numpy(rows, "copies")
            * ~np.isin(np.arange(len(doc_ids)), probe_idx[probe_idx == build_idx])
            - 1
        )
        return pa.table({**dict(zip(rows.column_names, rows.columns)), **added_columns})

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                find_run_offsets(
                    lengths_to_offsets(column_to_numpy(batch, "load"))[:-1]
                    // TILE_TOKENS
                )
            ):
                yield from join_tile(
                    pa.table(batch.slice(start, stop - start)).sort_by("doc_id")
                ).to_batches()

    sets_with_load = store(
        sets.withColumn(
            "load", greatest(size("tokens"), lit(TILE_TOKENS // tile_sets)).cast("long")
        )
    )
    sort_keys = ("anchor", "size", "doc_id")
    sorted_sets = (
        sets_with_load.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("anchor")
    )
    added_schema = (
        "tile long, leader long, n_links long, prefix array<long>, affords array<long>"
    )
    return sorted_sets.mapInArrow(
        join_tiles, f"{sorted_sets.schema.toDDL()}, {added_schema}"
    )


def _get_cross_tile_prefixes(tiled: DataFrame) -> DataFrame:
    """Return each set's prefix tokens that could produce a match in another tile."""
    entries = tiled.select(
        "doc_id", "size", "tile", "leader", inline(arrays_zip("prefix", "affords"))
    )
    prefix_stats = entries.groupBy("prefix").agg(
        F.min("size").alias("least_size"),
        F.max("affords").alias("most_afforded"),
        (F.min("tile") < F.max("tile")).alias("crosses"),
    )
    cross_tile = null_safe_join(
        entries,
        prefix_stats.filter("crosses AND most_afforded >= least_size"),
        ["prefix"],
        "inner",
    )
    return cross_tile.filter("affords >= least_size AND most_afforded >= size").select(
        *entries.columns
    )


def _resolve_leaders(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = null_safe_join(
        members, roots.withColumnRenamed("node", "leader"), ["leader"]
    )
    return joined.withColumn("leader", coalesce("root", "leader")).drop("root")


def _connect_tiles(tiled: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Map leaders to global roots, using a cheap pass that merges most components and then an exhaustive one."""
    roots = tiled.selectExpr("leader AS node", "leader AS root").filter("false")
    for build_probes in (_build_representative_probes, _build_minority_probes):
        if (
            prefixes.isEmpty()
            or (
                requests := store(build_probes(_resolve_leaders(prefixes, roots)))
            ).isEmpty()
        ):
            break
        roots = connected_components(
            _probe_tiles(tiled, requests, percent)
            .select("leader", "other")
            .union(roots)
        )
    return roots


def _build_representative_probes(prefixes: DataFrame) -> DataFrame:
    """For each token, route one set per component to one tile of the component with the smallest leader."""
    components = prefixes.groupBy("prefix", "leader").agg(
        F.min("doc_id").alias("doc_id"), F.min("tile").alias("own")
    )
    targets = components.groupBy("prefix").agg(
        min_by("own", "leader").alias("tile"), F.min("leader").alias("first")
    )
    return (
        null_safe_join(components, targets, ["prefix"], "inner")
        .filter("leader != first")
        .select("doc_id", "tile")
        .distinct()
    )


def _build_minority_probes(prefixes: DataFrame) -> DataFrame:
    """For each token, route sets outside its largest component to all other tiles where another component has it."""
    component_sizes = prefixes.groupBy("prefix", "leader").count()
    largest = component_sizes.groupBy("prefix").agg(
        F.max(struct("count", "leader"))["leader"].alias("largest")
    )
    minority_prefixes = null_safe_join(prefixes, largest, ["prefix"], "inner").filter(
        "leader != largest"
    )
    candidates = _meetings(
        minority_prefixes,
        prefixes,
        "tile != own AND (first != leader OR last != leader)",
    )
    return candidates.select("doc_id", "tile").distinct()


def _build_forward_probes(prefixes: DataFrame) -> DataFrame:
    """Route each set to the later tiles that share a prefix token, so each cross-tile match is found once.

    A tile's sets are batched into probe groups (the ``team`` column), each encoded as a bitmask. A frequent token
    therefore produces one row per group and tile, and a set is listed only once per tile that it probes.
    """
    index_in_tile = (
        row_number().over(Window.partitionBy("tile").orderBy("size", "doc_id")) - 1
    )
    sets = (
        prefixes.select("doc_id", "size", "tile")
        .distinct()
        .withColumn("seat", index_in_tile)
    )
    group_exprs = [
        f"seat div {_SETS_PER_PROBE_GROUP} AS team",
        f"shiftleft(1L, seat % {_SETS_PER_PROBE_GROUP}) AS bit",
    ]
    assignments = store(sets.selectExpr("doc_id", "tile", *group_exprs))
    probe_groups = (
        prefixes.join(assignments, ["doc_id", "tile"])
        .groupBy("prefix", "tile", "team")
        .agg(
            bit_or("bit").alias("asking"),
            F.min("size").alias("size"),
            F.max("affords").alias("affords"),
        )
    )
    candidates = _meetings(probe_groups, prefixes, "tile > own")
    probe_masks = candidates.groupBy("own", "team", "tile").agg(
        bit_or("asking").alias("asking")
    )
    members = null_safe_join(
        probe_masks,
        assignments.withColumnRenamed("tile", "own"),
        ["own", "team"],
        "inner",
    )
    return store(members.filter("(asking & bit) != 0").select("doc_id", "tile"))


def _meetings(probing: DataFrame, prefixes: DataFrame, wanted: str) -> DataFrame:
    tile_stats = prefixes.groupBy("prefix", "tile").agg(
        F.min("leader").alias("first"),
        F.max("leader").alias("last"),
        F.min("size").alias("least_size"),
        F.max("affords").alias("most_afforded"),
    )
    candidates = null_safe_join(
        probing.withColumnRenamed("tile", "own"), tile_stats, ["prefix"], "inner"
    )
    return candidates.filter(wanted).filter(
        "affords >= least_size AND most_afforded >= size"
    )


def _probe_tiles(tiled: DataFrame, requests: DataFrame, percent: int) -> DataFrame:
    """Join each requested tile with its probes. Hot tiles are salted, one replica per ``TILE_TOKENS`` of probe load.

    For the sets on both sides, returns their ``leader``, each ``other`` leader they match, and ``n_links``.
    """

    def probe_tile(rows: pa.Table) -> pa.Table:
        is_probe = column_to_numpy(rows, "probing")
        probe_idx, build_idx = PrefixTree(rows.filter(~is_probe)).join(
            rows.filter(is_probe), percent
        )
        probe_idx = np.flatnonzero(is_probe)[probe_idx]
        build_idx = np.flatnonzero(~is_probe)[build_idx]
        src = np.concatenate([probe_idx, build_idx])
        dst = np.concatenate([build_idx, probe_idx])
        doc_ids, leaders, copies = (
            column_to_numpy(rows, name) for name in ("doc_id", "leader", "copies")
        )
        links = pa.table(
            {
                "doc_id": doc_ids[src],
                "leader": leaders[src],
                "other": leaders[dst],
                "copies": copies[dst],
            }
        )
        link_counts = links.group_by(
            ["doc_id", "leader", "other"], use_threads=False
        ).aggregate([("copies", "sum")])
        return link_counts.rename_columns({"copies_sum": "n_links"})

    set_columns = ("doc_id", "size", "copies", "tokens", "leader")
    loads_by_tile = requests.join(tiled.select("doc_id", "load"), "doc_id").groupBy(
        "tile"
    )
    salt_counts = loads_by_tile.agg(ceil(F.sum("load") / TILE_TOKENS).alias("turns"))
    probes = null_safe_join(requests, salt_counts, ["tile"], "inner").join(
        tiled.select(*set_columns), "doc_id"
    )
    salted_probes = probes.selectExpr(
        "tile", "pmod(xxhash64(doc_id), turns) AS turn", "true AS probing", *set_columns
    )
    replicas = tiled.join(salt_counts, "tile").selectExpr(
        "tile", "explode(sequence(0, turns - 1)) AS turn", "false", *set_columns
    )
    grouped = salted_probes.union(replicas).groupBy("tile", "turn")
    return grouped.applyInArrow(
        probe_tile, "doc_id long, leader long, other long, n_links long"
    )
