"""Spelling normalization and fuzzy name matching without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions.numeric import truncating_div
from atalaya.functions.text import fold_name
from atalaya.operators.frequency import count_by_facets
from atalaya.operators.joins import LookupTable
from atalaya.sources.scratch import materialize


def normalize_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map labels differing only in case, accents or padding spaces to their most frequent spelling.

    Ties are broken by code point order. The lookup table holds only non-canonical variants, so free
    text with a single spelling does not increase its size.
    """
    counts = count_by_facets(df, {name: [name] for name in columns}).toDF(
        "_column", "_written", "total"
    )
    spellings = materialize(counts.withColumn("key", fold_name("_written")))
    canonical = spellings.groupBy("_column", "key").agg(
        F.expr("min(struct(-total, _written))._written AS _usual")
    )
    variants = spellings.join(canonical, ["_column", "key"]).filter(
        "_written != _usual"
    )
    lookup = LookupTable(
        variants.select("_column", "_written", "_usual"), ["_column", "_written"]
    )
    for name in columns:
        joined = lookup.join(
            df.withColumns({"_column": F.lit(name), "_written": df[name]}), "left"
        )
        df = joined.withColumn(name, F.coalesce("_usual", name)).select(df.columns)
    return df


def fuzzy_match_names(
    names: DataFrame,
    catalogue: DataFrame,
    blocking_keys: Sequence[str],
    name_col: str,
    id_col: str,
    max_edits: int,
) -> DataFrame:
    """Add the closest match's ID and edit distance (``edits``) to each distinct row of ``names``.

    Candidates are catalogue rows with the same ``blocking_keys`` whose ``name_col`` is within a
    Levenshtein distance of ``max_edits``. Ties go to the smallest ``id_col``, and both added
    columns are null if there is no candidate.

    When a name is split into ``max_edits + 1`` segments, at least one is unedited and shifts by at
    most ``max_edits`` positions (Li et al., "Pass-Join", VLDB 2011). An equi-join on segments
    therefore finds every candidate.
    """
    num_segments = max_edits + 1
    segment_index = _explode_range(0, max_edits)
    name_segments = (
        names.withColumn("_length", F.length(name_col))
        .withColumn("_number", segment_index)
        .withColumn("_piece", _extract_segment(name_col, num_segments, F.lit(0)))
    )
    join_keys = [*blocking_keys, "_length", "_number", "_piece"]
    catalogue_segments = (
        catalogue.withColumn("_shorter_by", _explode_range(-max_edits, max_edits))
        .withColumn("_number", segment_index)
        .withColumn("_shift", _explode_range(-max_edits, max_edits))
        # At least one unedited segment has no more edits on either side than segments on that side.
        .filter(F.abs("_shift") <= F.col("_number"))
        .filter(
            F.abs(F.col("_shorter_by") - F.col("_shift"))
            <= max_edits - F.col("_number")
        )
        .withColumn("_length", F.length(name_col) - F.col("_shorter_by"))
        .withColumn("_piece", _extract_segment(name_col, num_segments, F.col("_shift")))
        .select(*join_keys, F.col(name_col).alias("_listed"), id_col)
    )
    edit_distance = F.levenshtein(name_col, "_listed")
    best_match = F.min(
        F.when(
            edit_distance <= max_edits, F.struct(edit_distance.alias("edits"), id_col)
        )
    )
    return (
        name_segments.join(catalogue_segments, join_keys, "left")
        .groupBy(names.columns)
        .agg(best_match[id_col].alias(id_col), best_match["edits"].alias("edits"))
    )


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _extract_segment(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract the substring at segment ``_number`` of a name of ``_length``, offset by ``shift``."""
    start, end = (
        truncating_div(
            F.col("_length") * (F.col("_number") + step), F.lit(num_segments)
        )
        for step in (0, 1)
    )
    return F.substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )
