"""Customer clusters: parties linked through shared mobile numbers.

Every mobile links its parties to the smallest of them, so a mobile shared by
thousands of parties is one partially aggregated key, and the clusters are the
connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.columns import blank_to_null, is_ten_digit_mobile
from tillsync.job import job
from tillsync.operators.components import connected_components
from tillsync.sources.tables import Source

# A placeholder number some stores type instead of a real mobile.
PLACEHOLDER_MOBILE = "0000000000"


def party_mobile_edges(src: Source) -> DataFrame:
    """Distinct (party, mobile) pairs: valid ten-digit mobiles of known parties."""
    a = (src.mailing_addresses
         .select(F.col("linkguid").alias("party_id"), blank_to_null("mobileno").alias("mobile"))
         .where(is_ten_digit_mobile("mobile") & (F.col("mobile") != PLACEHOLDER_MOBILE)))
    known = src.ledgers.select(F.col("qbguid").alias("party_id"))
    return a.join(known, "party_id", "left_semi").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """Per party, the smallest party id reachable through shared mobiles."""
    first = edges.groupBy("mobile").agg(F.min("party_id").alias("first_party"))
    found = connected_components(edges.join(first, "mobile").select("party_id", "first_party"))
    return (edges.select("party_id").distinct()
                 .join(found, F.col("party_id") == F.col("node"), "left")
                 .select("party_id", F.coalesce("component", "party_id").alias("label")))


@job
def party_mobile_clusters(src: Source) -> DataFrame:
    """Per party with a usable mobile: its cluster id, cluster size and cluster mobiles."""
    edges = party_mobile_edges(src)
    labels = connected_labels(edges).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    mobiles = (edges.join(labels, "party_id").select("label", "mobile").distinct()
                    .groupBy("label").agg(F.count(F.lit(1)).alias("mobiles")))
    return (labels.join(sizes, "label").join(mobiles, "label")
                  .select("party_id", F.col("label").alias("cluster_id"), "cluster_size",
                          "mobiles"))
