"""Retailer identities: connected components of names linked by shared offer ids.

Min-label propagation over the bipartite name-offer graph.  Each round is two
grouped joins (names -> offers -> names); it stops when no label changes, which
happens after at most as many rounds as the longest shortest path between two
linked names, since labels only ever decrease.  The label table is checkpointed to the cluster's checkpoint folder every round so the
lineage stays short and a lost executor only replays one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def retailer_identities(offers: DataFrame) -> DataFrame:
    spark = offers.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from wattlens.session import checkpoint_root
        checkpoint_root(spark)
    edges = (offers.where(F.col("retailer").isNotNull() & F.col("offer_id").isNotNull())
             .select("retailer", "offer_id").distinct().checkpoint())
    labels = edges.select("retailer").distinct().withColumn("label", F.col("retailer")).checkpoint()
    while True:
        offer_label = (edges.join(labels, "retailer")
                       .groupBy("offer_id").agg(F.min("label").alias("olabel")))
        proposed = (edges.join(offer_label, "offer_id")
                    .groupBy("retailer").agg(F.min("olabel").alias("nlabel")))
        updated = (labels.join(proposed, "retailer", "left")
                   .select("retailer", F.least("label", F.coalesce("nlabel", "label")).alias("label"),
                           (F.coalesce(F.col("nlabel"), F.col("label")) < F.col("label")).alias("changed"))
                   .checkpoint())
        labels = updated.select("retailer", "label")
        if not updated.where("changed").limit(1).count():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("retailer", F.col("label").alias("identity"), "size")
