"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, struct, xxhash64

from feedmill.storage import materialize

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[Column | str],
    unique_key: str,
    downsample_factor: int,
    seed: int,
) -> DataFrame:
    """Sample exactly ceil(n / `downsample_factor`) rows from each stratum of n rows. Null is a valid stratum value.

    Each row's key is hashed with `seed` and the lowest hashes are selected, so the sample is independent of
    the table's physical layout. To avoid sorting entire strata, a histogram over 65,536 hash buckets determines
    how many rows to take from each bucket, and only the selected buckets are ranked, each independently.
    """
    row_hash = xxhash64(lit(seed), unique_key)
    hashed_df = df.withColumns(
        {
            "_stratum": struct(*strata),
            "_ticket": row_hash,
            "_bucket": shiftright(row_hash, 64 - _BUCKET_BITS),
        }
    )
    sample_size = f"(sum(count) OVER (PARTITION BY _stratum) + {downsample_factor - 1:d}) DIV {downsample_factor:d}"
    preceding_count = "sum(count) OVER (PARTITION BY _stratum ORDER BY _bucket) - count"
    selected_buckets = materialize(
        hashed_df.groupBy("_stratum", "_bucket")
        .count()
        .selectExpr(
            "_stratum",
            "_bucket",
            f"{sample_size} - ({preceding_count}) AS _open_places",
        )
        .filter("_open_places > 0")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_ticket", unique_key)
    )
    return (
        hashed_df.join(selected_buckets, ["_stratum", "_bucket"])
        .withColumn("_place", row_number)
        .filter("_place <= _open_places")
        .select(*df.columns)
    )
