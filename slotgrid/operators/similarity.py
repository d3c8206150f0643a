"""Exact nearest-match search by edit distance, using an equi-join instead of a cross join.

If a target is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged and near its
original offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts and targets are joined on these
segments, and the edit distance is computed only for the resulting candidate pairs.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_matches(
    texts: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Find the closest ``target`` for each ``text``, within ``max_distance`` code point edits.

    ``targets`` has ``target_id`` and ``target``. The result has these columns plus ``text`` and
    ``distance``. Ties are broken by the smallest ID, and unmatched texts are dropped.
    """
    n_segments = max_distance + 1
    target = F.col("target")
    text = F.col("text")
    segment = F.col("part")
    index = targets.withColumn(
        "part", F.explode(F.lit(list(range(n_segments))))
    ).select(
        "target_id",
        "target",
        _segment_hash(target, F.length(target), segment, n_segments, F.lit(0)),
    )
    probes = texts.select(
        "text", F.inline(_candidate_segment_offsets(max_distance))
    ).select(
        "text",
        _segment_hash(
            text, F.length(text) - F.col("growth"), segment, n_segments, F.col("shift")
        ),
    )
    distance = F.levenshtein(text, target, max_distance)
    return (
        probes.join(index, "segment")
        .withColumn("distance", distance)
        .where("distance >= 0")
        .groupBy("text")
        .agg(F.min(F.struct("distance", "target_id", "target")).alias("best"))
        .select("text", "best.*")
    )


def _segment_hash(
    text: Column, target_length: Column, segment: Column, n_segments: int, shift: Column
) -> Column:
    """Hash the substring of ``text`` at a target segment's position, offset by ``shift``."""
    start = F.floor(target_length * segment / n_segments)
    length = F.floor(target_length * (segment + 1) / n_segments) - start
    substring = F.substr(text, start + shift + 1, length)
    return F.xxhash64(target_length, segment, substring).alias("segment")


def _candidate_segment_offsets(max_distance: int) -> Column:
    """List the possible shifts of an unchanged segment for each length difference (``growth``).

    Some unchanged segment ``i`` has at most ``i`` edits before it and ``max_distance - i`` after.
    """
    offsets = range(-max_distance, max_distance + 1)
    struct_exprs = [
        f"named_struct('growth', {length_diff}, 'part', {segment}, 'shift', {shift})"
        for length_diff, segment, shift in product(
            offsets, range(max_distance + 1), offsets
        )
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    return F.expr(f"array({', '.join(struct_exprs)})")
