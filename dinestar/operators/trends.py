"""The business report's answers by month, each beside the month before.

All questions are answered in one pass: a record says what it adds to each answer,
and one grouping by month, question and labels sums that up.  An answer then counts
twice, as its own month's value and as the previous value of the month after, so
months are compared without a join on labels that may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dinestar.functions import norm, read_cost, rounded_mean, split_list, trim_spaces
from dinestar.operators.analytics import missing_phone, offers_service

VALUE = "decimal(38,2)"


def _adds(use_case: str, label1: Column | str, label2: Column | None = None, cost: Column | None = None,
          times: Column | None = None) -> Column:
    """What a record adds to one answer: to a mean its ``cost`` (``times`` is null),
    to a count ``times``."""
    nothing = F.lit(None)
    if cost is None and times is None:
        times = F.lit(1)
    return F.struct(F.lit(use_case).alias("use_case"), (F.lit(label1) if isinstance(label1, str) else label1).alias("label1"),
                    (nothing if label2 is None else label2).cast("string").alias("label2"),
                    (nothing if cost is None else cost).cast("decimal(38,0)").alias("cost"),
                    (nothing if times is None else times).cast("long").alias("times"))


def _additions() -> Column:
    """An array of all that a listing adds."""
    city, cuisines, tokens = F.col("listed_in_city"), F.col("cuisines"), split_list("cuisines")
    plain, stripped = read_cost("approx_cost"), read_cost("approx_cost", strip_commas=True)
    served = F.coalesce(offers_service(), F.lit(False))
    one = lambda condition, addition: F.when(condition, F.array(addition))
    parts = [
        F.when(city.isNotNull(), F.transform(tokens, lambda t: _adds("Top Cuisines per City", city, norm(t)))),
        one(plain.isNotNull(), _adds("Avg Cost per Type", F.col("listed_in_type"), cost=plain)),
        F.when(F.col("approx_cost").isNotNull(),
               F.transform(tokens, lambda t: _adds("Budget Cuisines", trim_spaces(t), cost=stripped))),
        one(norm("cuisines").isin("north indian", "south indian"), _adds("North/South Indian", cuisines, cost=plain)),
        one(city.isNotNull(), _adds("Top Cities by Restaurant Count", city)),
        F.array(_adds("Delivery & Missing Phones", "total", times=served.cast("int")),
                _adds("Delivery & Missing Phones", "missing", times=(served & missing_phone()).cast("int"))),
    ]
    return F.flatten(F.filter(F.array(*parts), lambda part: part.isNotNull()))


def monthly_answers(listings: DataFrame, month: str = "month") -> DataFrame:
    """``month, use_case, label1, label2, value`` over each month's listings alone."""
    key = ["month", "use_case", "label1", "label2"]
    return (listings.select(F.col(month).alias("month"), F.explode(_additions()).alias("addition")).select("month", "addition.*")
            .groupBy(*key).agg(F.coalesce(F.sum("times").cast(VALUE), rounded_mean("cost")).alias("value")))


def monthly_trend(answers: DataFrame) -> DataFrame:
    """Every answer beside its value in the latest earlier month that has any:
    ``value``, ``previous_value`` and ``change``.  An answer that only one of the two
    months has is null in the other.  Answers without a month are left out."""
    months = answers.where("month IS NOT NULL").select("month").distinct()  # one row a month, however many listings
    following = months.withColumn("following", F.lead("month").over(Window.orderBy("month")))
    none = F.lit(None).cast(VALUE)
    both = F.array(F.struct("month", "value", none.alias("previous_value")),
                   F.struct(F.col("following").alias("month"), none.alias("value"), F.col("value").alias("previous_value")))
    key = ["month", "use_case", "label1", "label2"]
    return (answers.join(following, "month").select("use_case", "label1", "label2", F.explode(both).alias("seen"))
            .select("use_case", "label1", "label2", "seen.*").where("month IS NOT NULL")
            .groupBy(*key).agg(F.max("value").alias("value"), F.max("previous_value").alias("previous_value"))
            .withColumn("change", (F.col("value") - F.col("previous_value")).cast(VALUE)))
