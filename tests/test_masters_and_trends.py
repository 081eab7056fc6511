"""Restaurant master records, link paths between urls of one entity, and monthly
trends, each against a plain version."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinestar.operators import analytics as A
from dinestar.operators import entities, trends
from dinestar.plans import staging
from dinestar.sources import read_table
from tests.conftest import tables


def plain_paths(rows: list) -> dict:
    """Breadth-first search from every component's smallest url."""
    numbers, carriers = collections.defaultdict(set), collections.defaultdict(set)
    for url, phone in rows:
        key = url.lower().strip(" ")
        numbers[key] |= {n for part in re.split("[\r\n]", phone or "") if len(n := re.sub("[^0-9]", "", part)) >= 8}
        for number in numbers[key]:
            carriers[number].add(key)
    found = {}
    for root in sorted(numbers):
        if root in found:
            continue
        found[root] = (root, 0, None, None)
        border = [root]
        while border:
            links = collections.defaultdict(list)
            for url in border:
                for number in numbers[url]:
                    for other in carriers[number] - found.keys():
                        links[other].append((url, number))
            steps = found[border[0]][1] + 1
            found |= {url: (root, steps, *min(ways)) for url, ways in links.items()}
            border = list(links)
    return found


def test_link_paths_are_shortest(spark):
    long_chain = [(f"c{i:02d}", f"{10**8 + i}\r\n{10**8 + i + 1}") for i in range(12)]  # made up for the test
    ring = [("r0", "20000000\n20000001"), ("r1", "20000001\n20000002"), ("r3", "20000000\n20000003"), ("r2", "20000002\n20000003"),
            (" R2 ", "20000002"), ("alone", None), ("short", "1234567")]
    central = [(f"hub{i}", "30000000\n30000001") for i in range(50)]
    rows = long_chain + ring + central + ring[:2]
    raw = spark.createDataFrame(rows, "url string, phone string")
    found = entities.link_paths(raw, entities.connected_urls(raw)).collect()
    assert {r.url_key: tuple(r)[1:] for r in found} == plain_paths(rows)
    assert len(found) == len({r.url_key for r in found})
    assert entities.link_paths(raw.where("false"), entities.connected_urls(raw.where("false"))).count() == 0


def answers_of(listings) -> dict:
    """The report's questions asked one by one, as (use case, labels) to value."""
    number = lambda value: None if value is None else float(value)
    found = {("Top Cuisines per City", r.city, r.cuisine): r.total_orders for r in A.cuisines_by_city(listings).collect()}
    found |= {("Avg Cost per Type", r[0], None): r[1] for r in A.avg_cost_by_type(listings).collect()}
    found |= {("Budget Cuisines", r[0], None): r[1] for r in A.budget_cuisines(listings).collect()}
    found |= {("North/South Indian", r[0], None): r[1] for r in A.single_cuisine_cost(listings).collect()}
    found |= {("Top Cities by Restaurant Count", r[0], None): r[1] for r in A.top_cities(listings).collect()}
    both = A.service_phone_summary(listings).first()
    found |= {("Delivery & Missing Phones", "total", None): both[0], ("Delivery & Missing Phones", "missing", None): both[1]}
    return {key: number(value) for key, value in found.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_trend_equals_questions_asked_by_month(spark, sf):
    """Listings dealt to months made up for the test, with a gap between them."""
    months = ["2024-01-01", "2024-02-01", "2024-05-01"]
    dealt = read_table(spark, tables(sf), "listings_raw").withColumn(
        "month", F.element_at(F.array(*map(F.lit, months)), F.pmod(F.hash("name", "votes"), F.lit(3)) + 1).cast("date")).cache()
    expected, before = {}, {}
    for month in months:
        now = answers_of(dealt.where(F.col("month") == month))
        expected |= {(month, *key): (now.get(key), before.get(key)) for key in now.keys() | before.keys()}
        before = now
    found = trends.monthly_trend(trends.monthly_answers(dealt)).collect()
    number = lambda value: None if value is None else float(value)
    assert {(str(r.month), r.use_case, r.label1, r.label2): (number(r.value), number(r.previous_value)) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.change == (None if None in (r.value, r.previous_value) else r.value - r.previous_value) for r in found)


def test_monthly_trend_counts_every_current_record(spark):
    folder = tables("sf0.01")
    trend = staging.monthly_report_trend(spark, folder)
    assert trend.columns == ["month", "use_case", "label1", "label2", "value", "previous_value", "change"]
    cities = trend.where("use_case = 'Top Cities by Restaurant Count'").agg(F.sum("value")).first()[0]
    assert cities == staging.drop_stream_ingest(spark, folder).where("listed_in_city IS NOT NULL").count()
