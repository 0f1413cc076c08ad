"""An exact similarity join on edit distance, implemented as an equi-join.

Each string is split into segments. ``k`` edits affect at most ``k`` of them and only shift the
others. So two strings within ``k`` edits share at least one signature, defined as the
string with ``k`` segments skipped. This extends the partition filter of Li et al., "Pass-Join"
(VLDB 2011). Matching on all remaining segments, instead of on any one, matters for business
names: most share a prefix, so a single segment would put most of them in one bucket.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More segments mean more signatures per string but fewer false positives per signature.
_NUM_SEGMENTS = 8


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return (``probe``, ``target``, ``distance``) for all pairs at most ``max_edits`` apart.

    Each input is a single column of distinct strings. A probe has more signatures than a target, so
    pass the smaller side as ``probes``.
    """
    delta_range = range(-max_edits, max_edits + 1)
    length_deltas = [
        deltas
        for deltas in product(delta_range, repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits
    ]
    # Spark's size estimates ignore explode, so without the hint it might broadcast the signatures.
    candidates = _generate_signatures(probes, "probe", length_deltas).join(
        _generate_signatures(targets, "target", [(0,) * max_edits]).hint("merge"),
        "signature",
    )
    return (
        candidates.groupBy("probe", "target")
        .agg(F.levenshtein("probe", "target", max_edits).alias("distance"))
        .filter("distance >= 0")
    )


def _generate_signatures(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Generate a signature per string for each combination of skipped segments and their length deltas.

    Segment boundaries are always those of the target, whose length is derived from the deltas. With one
    edit and segment 2 skipped, target ``abcdefgh`` and probe ``abcXdefgh`` (delta +1) both give
    the substrings ``ab`` and ``defgh``.
    """
    num_gaps = len(length_deltas[0])

    def boundary_sql(segment: str, preceding_gaps: int) -> str:
        offset_sql = "".join(f" + growth[{gap}]" for gap in range(preceding_gaps))
        return f"int(({segment}) * size DIV {_NUM_SEGMENTS}{offset_sql})"

    starts = [
        "0",
        *(boundary_sql(f"skipped[{gap}] + 1", gap + 1) for gap in range(num_gaps)),
    ]
    ends = [
        *(boundary_sql(f"skipped[{gap}]", gap) for gap in range(num_gaps)),
        "length",
    ]
    substrings = [
        f"substring({text_col}, {start} + 1, {end} - {start})"
        for start, end in zip(starts, ends, strict=True)
    ]
    total_delta_sql = " + ".join(f"growth[{gap}]" for gap in range(num_gaps))
    return (
        # The input is small but compute-heavy, so size-based partitioning would give too little parallelism.
        df.toDF(text_col)
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            text_col,
            f"length({text_col}) AS length",
            f"explode({_nested_array_sql(length_deltas)}) AS growth",
        )
        .selectExpr(
            "*",
            f"length - ({total_delta_sql}) AS size",
            f"explode({_nested_array_sql(list(combinations(range(_NUM_SEGMENTS), num_gaps)))}) AS skipped",
        )
        .selectExpr(
            text_col, f"xxhash64(size, skipped, {', '.join(substrings)}) AS signature"
        )
    )


def _nested_array_sql(rows: list[tuple[int, ...]]) -> str:
    inner_arrays = (f"array({', '.join(map(str, row))})" for row in rows)
    return f"array({', '.join(inner_arrays)})"
