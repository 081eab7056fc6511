"""The consolidated report and the CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from dinestar.operators import analytics as A, dimensions as D
from dinestar.operators.report import REPORT_COLUMNS, use_case_report as stack_report
from dinestar.plans import modelling, staging
from dinestar.session import input_tag, job_dir
from dinestar.sources import export_csv, export_single_file, read_export, read_table, write_version

AS_OF = dt.datetime(2025, 2, 1, 0, 0, 0)


def _outside_inputs(path: str, tables_dir: str) -> str:
    """Refuse to write exports into the input folder."""
    if path.rstrip("/").startswith(tables_dir.rstrip("/") + "/") or path.rstrip("/") == tables_dir.rstrip("/"):
        raise ValueError(f"export target {path} lies inside the input folder {tables_dir}")
    return path


def build_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The ten answers about stored tables, as text rows (not yet written)."""
    return _report(*(read_table(spark, tables_dir, name) for name in ("listings_raw", "known_facts", "known_restaurants")), as_of)


def _report(raw: DataFrame, facts: DataFrame, restaurants: DataFrame, as_of: dt.datetime) -> DataFrame:
    return stack_report(
        A.top_rated(facts, restaurants),
        A.cuisines_by_city(raw, sort=False),
        A.avg_cost_by_type(raw, sort=False),
        A.budget_cuisines(raw, merge_padded=False),
        A.service_phone_summary(raw),
        A.both_services(raw),
        A.single_cuisine_cost(raw),
        A.recent_restaurants(restaurants, as_of),
        A.top_cities(raw, sort=False),
    )


def use_case_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the report table (replacing earlier contents) and export it as
    exactly one CSV file next to it; return the written table."""
    root = _outside_inputs(f"{job_dir(spark, 'use_case_report')}/{input_tag(tables_dir)}", tables_dir)
    report = spark.read.parquet(write_version(build_report(spark, tables_dir, as_of), f"{root}/use_case_report"))
    export_single_file(report, f"{root}/exports/use_case_report.csv")
    return report


def export_all(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Export the raw table, the star schema and the answers as 14
    uncompressed CSV targets (overwriting), read each back and return its
    record count."""
    raw = read_table(spark, tables_dir, "listings_raw")
    facts = read_table(spark, tables_dir, "known_facts")
    restaurants = read_table(spark, tables_dir, "known_restaurants")
    star = modelling.write_star(spark, raw, modelling.star_root(spark, tables_dir))
    report = use_case_report(spark, tables_dir, as_of)
    out = _outside_inputs(f"{job_dir(spark, 'export_all')}/{input_tag(tables_dir)}", tables_dir)
    return _export(spark, out, raw, star, report, A.top_rated(facts, restaurants))


def _export(spark: SparkSession, out: str, raw: DataFrame, star: dict[str, DataFrame], report: DataFrame,
            top: DataFrame) -> DataFrame:
    """Write the CSV targets under ``out`` and count the records read back."""
    targets: dict[str, DataFrame] = {
        "top_rated_restaurants.csv": top,
        "top_budget_cuisines.csv": A.budget_cuisines(raw, merge_padded=True, sort=True),
        "use_case_report.csv": report.select(*REPORT_COLUMNS),
        "all_exports/listings_raw": raw,
        **{f"all_exports/{table}": rows for table, rows in star.items()},
        "all_exports/top_rated_restaurants": top,
        "all_exports/top_cuisines_by_city": A.cuisines_by_city(raw, sort=False).select("city", "cuisine", "total_orders"),
        "all_exports/avg_cost_by_type": A.avg_cost_by_type(raw, sort=False),
        "all_exports/budget_friendly_cuisines": A.budget_cuisines(raw, merge_padded=False),
        "all_exports/top_cities_by_restaurant_count": A.top_cities(raw, sort=True),
    }
    counts = None
    for target, df in targets.items():
        path = f"{out}/{target}"
        if target == "use_case_report.csv":
            export_single_file(df, path)
        else:
            export_csv(df, path)
        back = read_export(spark, path, df.columns).agg(F.count(F.lit(1)).alias("records"))
        row = back.select(F.lit(target).alias("target"), F.col("records").cast("bigint"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def staged_files_to_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """From staged files to the exported report, using only tables built on the
    way: load the files, build the star schema from their records, stamp the
    restaurants ``as_of``, answer the questions, write the report and export
    everything.  Raw values that no built dimension covers are written too."""
    root = _outside_inputs(f"{job_dir(spark, 'staged_files_to_report')}/{input_tag(tables_dir)}", tables_dir)
    raw = staging.stage_csv_ingest(spark, tables_dir).drop("path")
    star = modelling.write_star(spark, raw, f"{root}/star")
    write_version(_uncovered(raw, star), f"{root}/uncovered")
    restaurants = D.backfill(D.add_column(star["dim_restaurant"], "created_at", "timestamp_ntz"), "created_at", as_of)
    report = spark.read.parquet(write_version(_report(raw, star["fact_restaurant"], restaurants, as_of), f"{root}/report"))
    targets = _export(spark, f"{root}/exports", raw, star | {"dim_restaurant": restaurants}, report,
                      A.top_rated(star["fact_restaurant"], restaurants))
    write_version(targets, f"{root}/exported")
    return report


def _uncovered(raw: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw values without a member in their dimension: its name and
    the values that were looked up."""
    out = None
    for spec in D.ALL_DIMENSIONS:
        names = [f"_v{i}" for i in range(len(spec.matched))]
        missed = (raw.select(*spec.raw_match(prefix="_v")).distinct()
                  .join(star[modelling.STAR_DIMENSIONS[spec.name]].select(*spec.stored_match(prefix="_v")), names, "left_anti")
                  .select(F.lit(spec.name).alias("dimension"), F.array(*names).alias("looked_up")))
        out = missed if out is None else out.unionByName(missed)
    return out


# Jobs of this module, runnable by name.
JOBS = (
    "use_case_report",
    "export_all",
    "staged_files_to_report",
)
