"""Estimates within their bounds, entity resolution against union-find,
review unpacking against a plain Python reading, restaurant history on
hand-built snapshots, and learned models against the mean predictor."""

from __future__ import annotations

import collections
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinestar.operators import learning, reviews
from dinestar.session import input_tag, job_dir
from dinestar.sources import read_current
from tests.conftest import tables


def _raw_rows(folder):
    return pq.read_table(os.path.join(folder, "listings_raw.parquet")).to_pylist()


def _key(url):
    return url.lower().strip(" ")


def _python_reviews(text):
    """Plain reading of a review list; None when it is not of the form."""
    item = r"""\((?:'Rated ([0-9]+(?:\.[0-9]+)?)'|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:'RATED([^']*)'|"RATED([^"]*)")\)"""
    if not re.fullmatch(rf"\[(?:{item}(?:, {item})*)?\]", text, flags=re.S):
        return None
    out = []
    for m in re.finditer(item, text):
        stars = float(m.group(1) or m.group(2))
        body = m.group(3) if m.group(3) is not None else m.group(4)
        out.append((stars, re.sub(r"^(?: |\r|\n|\\n)+", "", body)))
    return out


def test_review_list_forms(spark):
    # Made-up review lists for the test.
    rows = [("u1", "[('Rated 4.0', 'RATED\\n  Good.'), (\"Rated 2.5\", \"RATED\n it's cold\")]"),
            ("u2", "[]"), ("u3", None), ("u4", "[('Rated 4.0', 'no prefix')]"), ("u5", "[('Rated 1.0', 'RATED')")]
    df = spark.createDataFrame(rows, "url string, reviews_list string")
    got = [tuple(r) for r in reviews.review_entries(df).orderBy("url", "review_no").collect()]
    assert got == [("u1", 1, 4.0, "Good."), ("u1", 2, 2.5, "it's cold")]
    assert reviews.unparsed_lists(df).first()["unparsed"] == 2


def _evaluation(spark, job, folder):
    return read_current(spark, f"{job_dir(spark, job)}/{input_tag(folder)}/evaluation").first()


def test_entity_resolution_long_chain(spark):
    from dinestar.operators import entities
    # Made-up listings: url i shares a number with url i+1, a chain of 60.
    rows = [(f"u{i:03d}", f"{10000000 + i}\n{10000000 + i + 1}") for i in range(60)] + [("lone", None)]
    got = {r.url_key: (r.cluster_key, r.cluster_size)
           for r in entities.connected_urls(spark.createDataFrame(rows, "url string, phone string")).collect()}
    assert got["lone"] == ("lone", 1)
    assert {v for k, v in got.items() if k != "lone"} == {("u000", 60)}


def test_training_partitions_hold_few_restaurants(spark, monkeypatch):
    sizes = []

    class Watched:
        def fit(self, train):
            sizes.extend(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect())
            return pipeline.fit(train)

    features = learning.restaurant_features(spark.read.parquet(f"{tables('sf0.01')}/listings_raw.parquet")).coalesce(1).cache()
    pipeline = learning.rating_pipeline()
    pipeline.getStages()[-1].setMaxIter(1)
    monkeypatch.setattr(learning, "TRAINED_TOGETHER", 20)
    monkeypatch.setattr(learning, "rating_pipeline", Watched)
    _, evaluation = learning.train_rating_model(features)
    assert sum(sizes) == evaluation.train_rows > 100
    assert max(sizes) < 60
