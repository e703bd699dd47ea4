"""One name per brain region, where files spell it differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_names(neurons: DataFrame) -> DataFrame:
    """brain_region, region_name and n_neurons for every spelling among ``neurons``.

    Spellings that agree in their letters and digits, in lower case, are one
    region; a text without any is a region of its own.  The most frequent
    spelling names the region, the lowest text among equals.
    """
    spellings = neurons.where("brain_region is not null").groupBy("brain_region").agg(F.count(F.lit(1)).alias("n_neurons"))
    letters = F.regexp_replace(F.lower("brain_region"), r"[^\p{L}\p{Nd}]", "")
    keyed = spellings.withColumn("region", F.when(letters == "", F.struct(F.lit(True).alias("own"), F.col("brain_region").alias("key")))
                                 .otherwise(F.struct(F.lit(False).alias("own"), letters.alias("key"))))
    names = keyed.groupBy("region").agg(F.min(F.struct((-F.col("n_neurons")).alias("n"), "brain_region")).alias("first"))
    return keyed.join(names, "region").select("brain_region", F.col("first.brain_region").alias("region_name"), "n_neurons")


def with_region_names(neurons: DataFrame, names: DataFrame) -> DataFrame:
    """``neurons`` with their regions' names; rows without a region stay as they are."""
    found = neurons.join(names.select("brain_region", "region_name"), "brain_region", "left")
    return found.withColumn("brain_region", F.col("region_name")).select(*neurons.columns)


REGION_NAMES_SQL = r"""
WITH s AS (SELECT brain_region, count(*) AS n, regexp_replace(lower(brain_region), '[^\p{L}\p{Nd}]', '', 'g') AS k
           FROM loaded_neurons WHERE brain_region IS NOT NULL GROUP BY 1),
     o AS (SELECT *, CASE WHEN k = '' THEN '=' || brain_region ELSE k END AS region FROM s)
SELECT brain_region, first_value(brain_region) OVER (PARTITION BY region ORDER BY n DESC, brain_region) AS region_name, n AS n_neurons
FROM o
"""
