"""Jobs over saved listing CSV files (stored as ``export_lines``) and the dashboard.

Files come in two layouts told apart by the header: the clean layout
(``Title,Rooms,...``) and the older indexed layout whose first header field is
empty. Both are read by column name with the dashboard's null rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado import schemas, session
from tejado.functions import text
from tejado.operators import csv_render
from tejado.operators import summary as summ
from tejado.operators.cards import rank_in_crawl
from tejado.plans.cards import clean_card_listings
from tejado.plans.crawls import run_final_job
from tejado.plans.output import next_version, publish
from tejado.sources import csv_lines, text_files
from tejado.sources.tables import read_table

LISTING = list(csv_lines.LISTING_COLUMNS)


def _lines(spark, table_dir) -> DataFrame:
    return read_table(spark, table_dir, "export_lines")


def scan_listings_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records of clean-layout files, bound by header name."""
    return csv_lines.scan_layout(_lines(spark, table_dir), csv_lines.CLEAN)


def scan_indexed_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records of indexed-layout files (unnamed index column dropped), bound by header name."""
    return csv_lines.scan_layout(_lines(spark, table_dir), csv_lines.INDEXED)


def union_export_layouts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records of both layouts as one table in the clean column order, with their layout."""
    parsed = csv_lines.parse_files(_lines(spark, table_dir))
    return parsed.where(F.col("layout").isNotNull()).select("file_id", "record_no", "layout", *LISTING)


def city_summary_by_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dashboard summary of each saved file, both layouts."""
    recs = union_export_layouts(spark, table_dir).withColumn("price_usd", text.parse_price("price"))
    return (
        recs.where(F.col("city").isNotNull())
        .groupBy("file_id", "city")
        .agg(F.count(F.lit(1)).alias("properties_sold"), summ.mean_price().alias("average_price"))
    )


def dashboard_summary(records: DataFrame) -> DataFrame:
    """seq_no, city, properties_sold, average_price of dashboard records (NULL city left out)."""
    recs = records.withColumn("price_usd", text.parse_price("price")).where(F.col("city").isNotNull())
    summary = recs.groupBy("city").agg(
        F.count(F.lit(1)).alias("properties_sold"), summ.mean_price().alias("average_price"))
    return summ.sort_summary(summary).select("seq_no", "city", "properties_sold", "average_price")


def save_dashboard(summary: DataFrame, output_dir: str) -> DataFrame:
    """Publish a summary as ``summary/`` and the series behind the two bar charts, in seq_no order."""
    summary = publish(summary, f"{output_dir}/summary")
    for name, column in (("chart_listing_counts", "properties_sold"), ("chart_average_prices", "average_price")):
        publish(summary.select("seq_no", "city", column).orderBy("seq_no"), f"{output_dir}/{name}")
    return summary


def city_dashboard_job(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dashboard job: stored lines of clean-layout files to the city summary and both chart series."""
    out = output_dir or session.run_dir(spark, "city_dashboard")
    return save_dashboard(dashboard_summary(scan_listings_csv(spark, table_dir)), out)


def dashboard_of_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """The same from all clean-layout CSV files on disk under ``path``."""
    records = read_listing_files(spark, path, save_to=session.run_dir(spark, "listing_file_lines")).where(F.col("layout") == csv_lines.CLEAN)
    return save_dashboard(dashboard_summary(records), output_dir)


def pages_to_dashboard_job(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored result pages to one clean CSV file per crawl, and from those files to the dashboard's city figures."""
    out = output_dir or session.stable_dir(spark, "pages_to_dashboard", table_dir)
    return dashboard_of_files(spark, run_final_job(spark, table_dir, f"{out}/listings").csv_dir, f"{out}/dashboard")


def read_csv_files(spark: SparkSession, path: str, *, group: str = "crawl_id", save_to: str | None = None) -> DataFrame:
    """Lines (file_id, line_no, line) of CSV files written by :func:`csv_render.write_csv_files`.

    file_id is the group the file was written for (its ``<group>=<value>`` folder).
    """
    lines = text_files.read_lines(spark, path, save_to=save_to)
    return lines.select(F.col(group).cast("bigint").alias("file_id"), "line_no", "line")


def read_listing_files(spark: SparkSession, path: str, *, save_to: str | None = None) -> DataFrame:
    """Listing CSV files on disk (either layout) as records, read like the stored export lines.

    file_id is the file's path. Large files are split across tasks.
    """
    lines = text_files.read_lines(spark, path, save_to=save_to).withColumnRenamed("file_path", "file_id")
    parsed = csv_lines.parse_files(lines.select("file_id", "line_no", "line"))
    return parsed.where(F.col("layout").isNotNull())


def recleaned(records: DataFrame) -> DataFrame:
    """Saved records with type, broker, room counts, neighborhood and city derived anew by today's rules.

    ``changed`` tells whether any of them differs from what was saved, '' counting as missing.
    """
    beds, baths = text.parse_rooms("rooms")
    hood, city = text.split_location("location")
    new = {"type": text.clean_type("type"), "broker": text.clean_broker("broker"), "bedrooms": beds, "bathrooms": baths,
           "neighborhood": hood, "city": city}
    changed = F.lit(False)
    for column, value in new.items():
        if column in csv_lines.COUNT_COLUMNS:
            changed = changed | ~value.eqNullSafe(F.col(column))
        else:
            changed = changed | (F.coalesce(value, F.lit("")) != F.coalesce(column, F.lit("")))
    return records.withColumns({**new, "changed": changed})


#: Records of a saved file that are placed together when the file is written again.
RECORDS_PER_BLOCK = 4096


def reclean_exports_job(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Saved files of both layouts brought up to today's cleaning, each also written anew as a clean-layout CSV file.

    The new files are a set of their own under ``csv/``; the saved ones stay as they are.
    """
    out = output_dir or session.stable_dir(spark, "recleaned_exports", table_dir)
    records = publish(recleaned(union_export_layouts(spark, table_dir)).select("file_id", "record_no", *LISTING, "changed"), f"{out}/records")
    placed = records.withColumn("page_id", F.floor((F.col("record_no") - 1) / RECORDS_PER_BLOCK))
    lines = csv_render.render_csv_lines(placed, schemas.CLEAN_CSV_COLUMNS, group="file_id", page_order=("page_id",), slot_order=("record_no",))
    csv_render.write_csv_files(lines, next_version(spark, f"{out}/csv"), group="file_id", new_folder=True)
    return records


def csv_round_trip(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean listings written as per-crawl CSV files and read back by column name."""
    out = output_dir or session.run_dir(spark, "csv_round_trip")
    listings = publish(clean_card_listings(read_table(spark, table_dir, "scraped_cards")), f"{out}/listings")
    order = dict(page_order=("page_no", "page_id"), slot_order=("row_no", "col_no"))
    lines = publish(csv_render.render_csv_lines(listings, schemas.CLEAN_CSV_COLUMNS, **order), f"{out}/csv_lines")
    csv_dir = next_version(spark, f"{out}/csv")
    csv_render.write_csv_files(lines, csv_dir, new_folder=True)
    read_back = csv_lines.scan_layout(read_csv_files(spark, csv_dir, save_to=session.run_dir(spark, "csv_file_lines")), csv_lines.CLEAN)
    ranked = rank_in_crawl(listings.select("crawl_id", "page_id", "page_no", "row_no", "col_no"))
    keys = ranked.select(F.col("crawl_id").alias("file_id"), F.col("seq_no").cast("int").alias("record_no"),
                         "page_id", "row_no", "col_no")
    return keys.join(read_back, ["file_id", "record_no"]).select("page_id", "row_no", "col_no", *LISTING)
