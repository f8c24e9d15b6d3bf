"""Journal jobs over yearly ranking rows: share of women authors by subject area and quartile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.catalog import table
from meridian.operators import journals
from meridian.session import output_dir
from meridian.sources.tables import TableSet


def journals_prepare(spark: SparkSession, base: str) -> DataFrame:
    """One row per journal row and subject area with a numeric share of women authors."""
    return journals.prepare_journals(table(spark, base, "journals"))


def area_median(spark: SparkSession, base: str) -> DataFrame:
    """Row count and exact median share of women authors per year and subject area."""
    return journals.area_medians(journals_prepare(spark, base))


def journal_share_change(spark: SparkSession, base: str) -> DataFrame:
    """Whether an area's share of women authors moved because its journals changed or because others are listed."""
    return journals.share_changes(journals_prepare(spark, base))


def top_areas_by_median(spark: SparkSession, base: str, year: int = 2024, n: int = 10) -> DataFrame:
    """The ``n`` subject areas with the highest median share in ``year``, ranked."""
    prepared = journals_prepare(spark, base).where(F.col("year") == year)
    return journals.top_areas(journals.area_medians(prepared), n)


def box_stats_top_areas(spark: SparkSession, base: str, year: int = 2024, n: int = 10) -> DataFrame:
    """Box-plot statistics of the share of women authors for a year's top areas by median."""
    prepared = journals_prepare(spark, base).where(F.col("year") == year)
    top = journals.top_areas(journals.area_medians(prepared), n).select("area")
    return journals.box_stats(prepared.join(top, "area", "left_semi"), ["area"])


def box_stats_drilldown(spark: SparkSession, base: str, year: int = 2024, area: str | None = None) -> DataFrame:
    """Box statistics per quartile for one year and area (default: that year's top area)."""
    prepared = journals_prepare(spark, base).where(F.col("year") == year)
    if area is None:
        chosen = journals.top_areas(journals.area_medians(prepared), 1).select("area")
        rows = prepared.join(chosen, "area", "left_semi")
    else:
        rows = prepared.where(F.col("area") == area)
    return journals.box_stats(rows.where(F.col("quartile").isNotNull()), ["quartile"])


def preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` journal rows by id and year (a top-n, not a full sort)."""
    return table(spark, base, "journals").orderBy("sourceid", "year").limit(n)


def journal_dashboard(spark: SparkSession, base: str, out: str | None = None, n: int = 10) -> DataFrame:
    """Whole journal job for every year: prepared rows, medians, top areas, box statistics.

    Returns per (year, area) the box statistics of each year's top ``n`` areas, and stores
    the per-quartile statistics of each of those areas for drill-down.
    """
    out = out or output_dir(spark, "journal_dashboard")
    run = TableSet(spark, out)
    prepared = run.write("prepared_journals", journals.prepare_journals(table(spark, base, "journals")))
    medians = run.write("area_medians", journals.area_medians(prepared))
    top = run.write("top_areas", journals.top_areas(medians, n, by=["year"]))
    in_top = prepared.join(top.select("year", "area"), ["year", "area"], "left_semi")
    stats = run.write("top_area_box_stats", journals.box_stats(in_top, ["year", "area"]))
    run.write(
        "quartile_box_stats",
        journals.box_stats(in_top.where(F.col("quartile").isNotNull()), ["year", "area", "quartile"]),
    )
    run.commit()
    return stats
