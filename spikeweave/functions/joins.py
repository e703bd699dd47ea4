"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to(big: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``big`` whose ``on`` value occurs in ``keys``.

    A semi-join; adaptive execution broadcasts the key side when its
    materialised size is under the broadcast threshold, else it shuffles.
    """
    return big.join(keys.select(on).where(F.col(on).isNotNull()).distinct(), on=on, how="left_semi")
