"""Deterministic stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.numeric import truncating_div, uniform_hash
from atalaya.operators.frequency import count_by
from atalaya.operators.joins import lookup_join


def file_position() -> Column:
    """Return the Parquet file name and row index, as a row ID for tables without a key."""
    return F.struct("_metadata.file_name", "_metadata.row_index")


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    row_id: Column,
    balance_cols: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum (all rows if fewer) and add a ``weight`` column.

    Rows in a stratum have equal selection probability, and ``row_id`` distinguishes duplicates.
    The sample is allocated proportionally across the categories of ``balance_cols``, so their
    weighted shares are exact up to rounding. Rows with a negligible chance of selection are
    filtered out before the shuffle.
    """
    cell_keys = [*strata, *balance_cols]
    quotas = _allocate_quotas(
        count_by(df, cell_keys, "_rows"), strata, balance_cols, sample_size, seed
    )
    hashed = df.withColumn("_lot", uniform_hash(F.lit(seed), row_id, *df.columns))
    # By the Chernoff bound, this threshold leaves at most one in 10**20 cells short of its quota.
    threshold = (F.col("_quota") + 10 * F.sqrt("_quota") + 100) / F.col("_rows")
    row_number = F.row_number().over(Window.partitionBy(cell_keys).orderBy("_lot"))
    return (
        lookup_join(hashed, quotas, cell_keys)
        .filter(F.col("_lot") < threshold)
        .withColumn("_place", row_number)
        .filter("_place <= _quota")
        .select(*df.columns, "weight")
    )


def _allocate_quotas(
    cell_counts: DataFrame,
    strata: Sequence[str],
    balance_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Allocate each stratum's sample to its cells by systematic sampling over cumulative counts."""
    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("_rows").over(stratum_window)
    cell_end = F.sum("_rows").over(stratum_window.orderBy(*strata, *balance_cols))
    num_samples = F.least(stratum_size, F.lit(sample_size))
    offset = F.floor(uniform_hash(F.lit(seed), *strata) * stratum_size)

    def count_samples_before(position: Column) -> Column:
        return truncating_div(position * num_samples + offset, stratum_size)

    quota = count_samples_before(cell_end) - count_samples_before(
        cell_end - F.col("_rows")
    )
    return cell_counts.withColumns(
        {"_quota": quota, "weight": stratum_size / num_samples}
    ).filter("_quota > 0")
