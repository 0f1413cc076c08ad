"""Jaccard similarity self-join, computed as a tiled product of a sparse incidence matrix and its transpose.

Rows are grouped into small blocks of similar documents, and each task multiplies a pair of blocks (a
tile). A row is replicated only to blocks where the prefix and size filters allow a match, so empty
tiles are never computed. Each task returns a spanning forest rather than the matching pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.dedup.overlap import find_links_in_tile
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup_join
from ordermill.storage import materialize_and_clean_shuffle

_MAX_BLOCK_ROWS = 256
# Blocks in the same group (the ``team`` column) aren't compared. This sentinel marks ungrouped blocks.
_NO_GROUP = "-1L"


class BlockedProduct:
    """Finds the pairs of ``nodes`` whose Jaccard similarity meets the threshold ``least``.

    Each node is a distinct set, with its ``size``, its number of ``copies`` in the corpus, its shared
    ``columns`` and their ``prefix``. Links are returned as one row per tile and linked ``node``, with
    the node's spanning tree ``root`` and its ``n_links`` in that tile.
    """

    def __init__(self, nodes: DataFrame, least: Fraction, block_shingles: int):
        self._rows = nodes.select("node", "size", "copies", "columns")
        self._least = least
        self._block_shingles = block_shingles
        self._entries = materialize_and_clean_shuffle(_build_prefix_index(nodes))
        weight = F.expr(
            f"greatest(max(size), {block_shingles // _MAX_BLOCK_ROWS}) AS weight"
        )
        node_anchors = self._entries.groupBy("node").agg(
            F.expr("min(anchor) AS anchor"), weight
        )
        self._blocks = materialize_and_clean_shuffle(
            self._blocked(node_anchors, "anchor")
        )

    def all_links(self) -> DataFrame:
        """Return all links, each counted in exactly one tile."""
        return self._multiply(self._blocks.withColumn("team", F.expr(_NO_GROUP)))

    def connecting_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as ``all_links``.

        Two passes avoid quadratic work on large groups of near-duplicates. The first compares the
        overflow blocks of a split group (``part > 0``) only with first blocks. The second compares them
        with each other, skipping pairs that are already in the same component.
        """
        links = self._multiply(
            self._blocks.withColumn("team", F.expr(f"if(part > 0, 0, {_NO_GROUP})"))
        )
        overflow_blocks = self._blocks.filter("part > 0")
        if overflow_blocks.isEmpty():
            return links
        components = connected_components(links.select("node", "root"))
        with_roots = overflow_blocks.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        with_groups = self._blocked(with_roots, "root").withColumn(
            "team", F.expr(f"if(parts > 1, root, {_NO_GROUP})")
        )
        remaining_links = self._multiply(
            materialize_and_clean_shuffle(self._blocked(with_groups, "anchor", "team"))
        )
        return remaining_links.unionByName(components, allowMissingColumns=True)

    def _blocked(self, nodes: DataFrame, *group_cols: str) -> DataFrame:
        """Hash-partition each group into ``parts`` based on its total weight; each ``part`` is a ``block``."""
        part_counts = nodes.groupBy(*group_cols).agg(
            F.expr(f"ceil(sum(weight) / {self._block_shingles}) AS parts")
        )
        return (
            lookup_join(nodes.drop("parts"), part_counts, list(group_cols), "inner")
            .withColumn("part", F.pmod(F.xxhash64("node", "parts"), "parts"))
            .withColumn("block", F.xxhash64(*group_cols, "part"))
        )

    def _multiply(self, blocks: DataFrame) -> DataFrame:
        threshold = self._least
        candidate_rows = self._visits(blocks).join(self._rows, "node")
        tile_keys = {
            "left_block": F.least("block", "other"),
            "right_block": F.greatest("block", "other"),
        }
        links = (
            candidate_rows.withColumns(tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: find_links_in_tile(tile, threshold),
                "node bigint, root bigint, n_links bigint",
            )
        )
        return materialize_and_clean_shuffle(links)

    def _visits(self, blocks: DataFrame) -> DataFrame:
        """Return each ``node`` with its own ``block`` and every ``other`` block that may contain a match."""
        block_entries = self._entries.join(
            blocks.select("node", "block", "team"), "node"
        )
        block_stats = block_entries.groupBy(
            "shingle", F.expr("block AS other"), F.expr("team AS other_team")
        ).agg(
            F.expr("any(leads) AS other_leads"),
            F.expr("min(size) AS smallest"),
            F.expr("max(size) AS largest"),
            F.expr("count(*) AS holders"),
        )
        shingle_groups = block_stats.selectExpr(
            "shingle", "other_team AS team"
        ).distinct()
        candidate_blocks = block_stats.join(shingle_groups, "shingle").filter(
            f"team = {_NO_GROUP} OR team <> other_team"
        )
        numerator, denominator = self._least.as_integer_ratio()
        candidate_filter = f"""
            (leads OR other_leads) AND (other <> block OR holders > 1)
            AND {denominator} * largest >= {numerator} * size AND {denominator} * size >= {numerator} * smallest
        """
        candidates = lookup_join(
            block_entries, candidate_blocks, ["shingle", "team"], "inner"
        ).filter(candidate_filter)
        return candidates.select("node", "block", "other").distinct()


def _build_prefix_index(nodes: DataFrame) -> DataFrame:
    """Return one row per node and prefix shingle that can link it. ``anchor`` is the shingle's smallest node id."""
    entries = nodes.selectExpr(
        "node", "size", "n_leading", "posexplode(prefix) AS (position, shingle)"
    )
    entries = entries.selectExpr(
        "node", "size", "shingle", "position < n_leading AS leads"
    )
    shingles = entries.groupBy("shingle").agg(
        F.expr("min(node) AS anchor"), F.expr("count(*) > 1 AND any(leads) AS can_link")
    )
    return lookup_join(
        entries, shingles.filter("can_link").drop("can_link"), "shingle", "inner"
    )
