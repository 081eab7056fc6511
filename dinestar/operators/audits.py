"""Dimension-coverage audits.

``NOT IN`` and ``NOT EXISTS`` differ when NULLs are present:

* single-column ``x NOT IN (subquery)``: if the subquery holds a NULL,
  nothing qualifies; a NULL ``x`` qualifies only when the subquery is empty;
  otherwise a left anti join on ``x``.
* row-value ``(a, b) NOT IN (subquery)``: a pair qualifies only when, for
  every stored pair, some column is non-NULL on both sides and differs.
  Stored pairs are split by NULL pattern and raw pairs by NULL pattern; each
  case becomes left anti joins on the columns that are non-NULL on both
  sides, plus a few existence flags.
* ``NOT EXISTS`` with equality: a left anti join; NULL keys never match, so
  rows with a NULL key are always returned.

Spark's own null-aware anti join needs a broadcast of the subquery (and a
nested-loop join for row values); these formulations are plain hash/sort
anti joins that scale with the dimension.  Existence flags are single
aggregate rows collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def not_in(probe: DataFrame, probe_value: Column, subquery_values: DataFrame) -> DataFrame:
    """Rows of ``probe`` whose ``probe_value`` is NOT IN the single column of
    ``subquery_values`` (SQL semantics)."""
    value = subquery_values.columns[0]
    flags = subquery_values.agg(F.count(F.lit(1)).alias("n"),
                                F.count_if(F.col(value).isNull()).alias("nulls")).first()
    if flags["nulls"] > 0:
        return probe.limit(0)
    if flags["n"] == 0:
        return probe
    keyed = probe.withColumn("_probe", probe_value)
    values = subquery_values.select(F.col(value).alias("_value")).distinct()
    return (keyed.join(values, keyed["_probe"] == values["_value"], "left_anti")
            .where(F.col("_probe").isNotNull()).drop("_probe"))


def not_in_pairs(probe: DataFrame, a: str, b: str, stored: DataFrame, sa: str, sb: str) -> DataFrame:
    """Distinct ``(a, b)`` rows of ``probe`` that are NOT IN the row values
    ``(sa, sb)`` of ``stored`` (SQL semantics)."""
    pairs = probe.select(a, b).distinct()
    s = stored.select(F.col(sa).alias("_x"), F.col(sb).alias("_y"))
    flags = s.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("_x").isNull()).alias("x_null"),
                  F.count_if(F.col("_y").isNull()).alias("y_null"),
                  F.count_if(F.col("_x").isNull() & F.col("_y").isNull()).alias("both_null")).first()
    if flags["n"] == 0:
        return pairs
    ca, cb = F.col(a), F.col(b)
    parts = []
    # Raw (NULL, NULL): blocked by any stored pair.
    # Raw (a, NULL): blocked by a stored pair with x = a or x NULL.
    if flags["x_null"] == 0:
        xs = s.where(F.col("_x").isNotNull()).select("_x").distinct()
        left = pairs.where(ca.isNotNull() & cb.isNull())
        parts.append(left.join(xs, left[a] == xs["_x"], "left_anti"))
    # Raw (NULL, b): blocked by a stored pair with y = b or y NULL.
    if flags["y_null"] == 0:
        ys = s.where(F.col("_y").isNotNull()).select("_y").distinct()
        right = pairs.where(ca.isNull() & cb.isNotNull())
        parts.append(right.join(ys, right[b] == ys["_y"], "left_anti"))
    # Raw (a, b): blocked by stored (a, b), (a, NULL), (NULL, b) or (NULL, NULL).
    if flags["both_null"] == 0:
        full = pairs.where(ca.isNotNull() & cb.isNotNull())
        exact = s.where(F.col("_x").isNotNull() & F.col("_y").isNotNull()).distinct()
        full = full.join(exact, (full[a] == exact["_x"]) & (full[b] == exact["_y"]), "left_anti")
        x_only = s.where(F.col("_x").isNotNull() & F.col("_y").isNull()).select("_x").distinct()
        full = full.join(x_only, full[a] == x_only["_x"], "left_anti")
        y_only = s.where(F.col("_x").isNull() & F.col("_y").isNotNull()).select("_y").distinct()
        full = full.join(y_only, full[b] == y_only["_y"], "left_anti")
        parts.append(full)
    if not parts:
        return pairs.limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_exists(probe: DataFrame, probe_keys: list[Column], stored: DataFrame,
               stored_keys: list[Column], output: list[str]) -> DataFrame:
    """Distinct ``output`` rows of ``probe`` with no stored row whose keys
    are all equal (NULL never equal)."""
    names = [f"_k{i}" for i in range(len(probe_keys))]
    left = probe.select(*output, *[k.alias(n) for k, n in zip(probe_keys, names)]).distinct()
    right = stored.select(*[k.alias(n) for k, n in zip(stored_keys, names)]).distinct()
    cond = None
    for n in names:
        c = left[n] == right[n]
        cond = c if cond is None else (cond & c)
    return left.join(right, cond, "left_anti").select(*output)
