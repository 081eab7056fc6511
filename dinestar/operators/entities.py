"""Grouping restaurant urls that share phone numbers.

The urls and phone numbers form a bipartite graph; entities are its
connected components.  Components are found by alternating minimum-label
propagation, expressed as DataFrame aggregations:

* each number takes the smallest label of the urls carrying it;
* each url takes the smallest label of its numbers (or keeps its own);
* each url then also takes its label's own label when smaller (pointer
  jumping): a label is always a url of the same component, so this only
  shortcuts, and it halves the length of label chains every round.

Labels start as the url keys themselves, so a component's final label is
its smallest url key.  Each round is two partially aggregated group-bys and
one join; a number shared by a huge chain costs one partial minimum per task
before the shuffle, and the join back is split by adaptive skew handling.
Rounds repeat until no label changes, with no cap; thanks to pointer
jumping the number of rounds grows with the logarithm of the longest chain
rather than with the chain itself; every round's labels are written to the
shared checkpoint folder so lineage stays short and lost executors only redo
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dinestar.functions import url_key
from dinestar.sources.tables import materialize


def phone_numbers(c: str = "phone") -> F.Column:
    """Usable numbers of a phone text: split at CR and LF, keep digits only,
    keep parts with at least 8 digits."""
    parts = F.transform(F.split(F.col(c), r"[\r\n]"), lambda p: F.regexp_replace(p, "[^0-9]", ""))
    return F.filter(parts, lambda p: F.length(p) >= 8)


def connected_urls(raw: DataFrame) -> DataFrame:
    """One row per url key: its component's smallest url key and size."""
    keyed = raw.select(url_key("url").alias("url_key"), phone_numbers("phone").alias("numbers"))
    urls = keyed.select("url_key").distinct()
    edges = materialize(keyed.select("url_key", F.explode("numbers").alias("number")).distinct(), "edges")
    labels = materialize(urls.select("url_key", F.col("url_key").alias("label")), "labels")
    while True:
        number_labels = (edges.join(labels, "url_key")
                         .groupBy("number").agg(F.min("label").alias("label")))
        proposed = (edges.join(number_labels, "number")
                    .groupBy("url_key").agg(F.min("label").alias("proposed")))
        stepped = (labels.join(proposed, "url_key", "left")
                   .select("url_key", F.col("label").alias("before"),
                           F.least("label", F.coalesce("proposed", "label")).alias("label")))
        jumped = stepped.join(stepped.select(F.col("url_key").alias("label"), F.col("label").alias("via")),
                              "label", "left")
        updated = materialize(
            jumped.select("url_key", F.least("label", F.coalesce("via", "label")).alias("label"),
                          (F.least("label", F.coalesce("via", "label")) < F.col("before")).alias("changed")),
            "labels")
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("url_key", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("url_key", F.col("label").alias("cluster_key"), "cluster_size")


def link_paths(raw: DataFrame, clusters: DataFrame) -> DataFrame:
    """The shortest chain of shared numbers from each url key to its cluster's key:
    ``steps``, and the next url key on the way there with the number both carry
    (the smallest, where several chains are as short).

    ``clusters`` has a ``url_key`` and ``cluster_key`` for every url of ``raw``
    (:func:`connected_urls`).  The search goes out from all cluster keys at once, one
    link a round.  Numbers are done once reached, so each is followed only once, also
    one that very many urls carry; a round's results are written to the shared
    checkpoint folder."""
    edges = materialize(raw.select(url_key("url").alias("url_key"), F.explode(phone_numbers("phone")).alias("number")).distinct(), "edges")
    found = border = clusters.where("url_key = cluster_key").select(
        "url_key", F.lit(0).cast("bigint").alias("steps"), F.lit(None).cast("string").alias("previous_url_key"),
        F.lit(None).cast("string").alias("shared_number"))
    steps = 0
    while True:
        steps += 1
        numbers = materialize(edges.join(border.select("url_key"), "url_key").groupBy("number").agg(
            F.min("url_key").alias("previous")), "reached-numbers")
        # Urls reached before the last round have no numbers left, so only that round's are known already.
        border = materialize(
            edges.join(numbers, "number").groupBy("url_key").agg(F.min(F.struct("previous", "number")).alias("link"))
            .join(border.select("url_key"), "url_key", "left_anti")
            .select("url_key", F.lit(steps).cast("bigint").alias("steps"), F.col("link.previous").alias("previous_url_key"),
                    F.col("link.number").alias("shared_number")), "reached-urls")
        if border.isEmpty():
            break
        found = found.unionAll(border)
        edges = materialize(edges.join(numbers, "number", "left_anti"), "edges")
    return clusters.select("url_key", "cluster_key").join(found, "url_key")
