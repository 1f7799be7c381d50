"""Select a canonical record for each connected component of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.operators.lookup import SizedTable, lookup


def with_canonical_id(nodes: DataFrame, labels: DataFrame | SizedTable) -> DataFrame:
    """Add ``keeper``, the minimum ``first`` in each connected component, to rows of ``node`` and ``first``.

    ``labels`` holds the component labels of linked nodes only.
    """
    labelled = lookup(nodes, labels, ["node"])
    canonical_ids = (
        labelled.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.min("first").alias("keeper"))
    )
    return (
        lookup(labelled, canonical_ids, ["label"])
        .withColumn("keeper", F.coalesce("keeper", "first"))
        .drop("label")
    )
