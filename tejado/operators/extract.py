"""Distributed extraction from stored result pages.

One pass over the pages parses each page once and yields, per page, the page
facts (grid present, next link, sort label) and its cards as an array of at
most 30 structs. Card tables and page-fact tables are projections of that one
pass, so a job needing both parses every page only once.

The parse runs in Python, the only Python step of the pipeline; everything after
it is native Spark. Only a page's html and url go to the Python worker, about a
hundred pages at a time, so its memory does not grow with the table. Filters do
not pass through the parse, so callers filter pages before calling it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.operators import html_pages

# The parse runs in Python workers; ship this module and the page reader by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(html_pages)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_FIELDS = ("title", "rooms", "price", "type1", "type2", "location", "link", "broker_alt")

CARD_STRUCT = T.StructType(
    [T.StructField("row_no", T.IntegerType()), T.StructField("col_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in CARD_FIELDS]
)

PARSED_PAGE = T.StructType([
    T.StructField("has_grid", T.BooleanType()),
    T.StructField("next_url", T.StringType()),
    T.StructField("sort_label", T.StringType()),
    T.StructField("cards", T.ArrayType(CARD_STRUCT)),
])

PARSED_FIELDS = tuple(f.name for f in PARSED_PAGE.fields)

def _page_reader(with_cards: bool):
    """The page reader as a column function. It is given some pages at a time, so a worker holds few of them."""

    def read(html, url):
        return html_pages.read_page(html, url, with_cards=with_cards)

    # Marked as nondeterministic, so that no page is parsed again for a filter or another column.
    return F.udf(read, PARSED_PAGE, useArrow=False).asNondeterministic()


def _scan_tasks(pages: DataFrame) -> int:
    """About how many tasks a scan of ``pages`` has, from the planner's estimate of its size; no job is run."""
    size = int(pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    per_task = pages.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return -(-size // per_task)


def parse_pages(pages: DataFrame, *, min_partitions: int | None = None, with_cards: bool = True) -> DataFrame:
    """One row per page: its columns except html, plus has_grid, next_url, sort_label and cards.

    ``pages`` needs page_id, url and html. Other columns stay beside the
    Python step, so no join is needed to get them back. A scan with
    fewer partitions than the cluster has cores (a few large files) is spread
    round-robin first so the parse runs in parallel; a scan that already has
    enough partitions is not shuffled. Streams are passed as they are (the
    caller decides how micro-batches are spread). ``with_cards=False`` leaves
    the card arrays empty, for jobs that only need the page facts.
    """
    spark = pages.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if not pages.isStreaming and _scan_tasks(pages) < wanted:
        pages = pages.repartition(wanted)
    passthrough = [c for c in pages.columns if c != "html"]
    parsed = pages.select(*passthrough, _page_reader(with_cards)("html", "url").alias("_parsed"))
    return parsed.select(*passthrough, "_parsed.*")


def explode_cards(parsed: DataFrame) -> DataFrame:
    """One row per card of parsed pages, with the page's crawl_id and page_no."""
    keep = [c for c in ("crawl_id", "page_id", "page_no") if c in parsed.columns]
    return parsed.select(*keep, F.inline("cards"))
