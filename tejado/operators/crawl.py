"""Following next-page links through the stored pages of each crawl.

A crawl's walk starts at its earliest-fetched page (ties: lower page_id) and
follows each page's next link to the stored page of the same crawl with exactly
that url. It stops at a page without a next link, at a link to no stored page,
at a link back to a page already visited, or after ``max_pages`` pages.

Each step is an equi-join of one row per crawl in flight with the link table
(one row per page); no task ever holds a whole crawl. With a page limit k the
walk is one lazy plan of k joins that carries the path as k columns, so a link
back into the path is seen without a join. Without a limit the walk runs in
chunks of ``CHUNK`` pages: each chunk is such a plan, one semi-join finds the
first page of the chunk already visited in an earlier chunk, and the chunk is
written with ``checkpoint()`` so the next one reads files, not a growing
lineage. The number of iterations is the longest chain divided by ``CHUNK``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_PAGE = "last_page"
MISSING_PAGE = "missing_page"
CYCLE = "cycle"
LIMIT = "limit"
NO_PAGES = "no_pages"


def start_pages(facts: DataFrame) -> DataFrame:
    """(crawl_id, page_id) of each crawl's earliest-fetched page; ties go to the lower page_id."""
    first = F.min(F.struct("fetched_at", "page_id"))
    return facts.groupBy("crawl_id").agg(first.alias("_s")).select("crawl_id", F.col("_s.page_id").alias("page_id"))


def page_links(facts: DataFrame) -> DataFrame:
    """(crawl_id, page_id, next_url, target): target is the stored page the next link points to."""
    targets = (
        facts.groupBy("crawl_id", F.col("url").alias("next_url"))
        .agg(F.min("page_id").alias("target"))
    )
    return facts.select("crawl_id", "page_id", "next_url").join(targets, ["crawl_id", "next_url"], "left")


def walk(facts: DataFrame, max_pages: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Walk every crawl's page chain.

    ``facts`` needs crawl_id, page_id, url, fetched_at and next_url. Returns
    ``(visited, ends)``: visited is (crawl_id, page_seq, page_id), one row per
    visited page; ends is (crawl_id, pages_walked, stop_reason) with
    stop_reason one of 'last_page', 'missing_page', 'cycle' or 'limit'.
    """
    if max_pages is None:
        return _walk_to_end(facts)
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    return _walk_limited(facts, max_pages)


CONTINUE = "continue"
CHUNK = 8


def _chain(links: DataFrame, starts: DataFrame, k: int, *, open_end: bool) -> DataFrame:
    """Walk up to k pages from ``starts`` (crawl_id, p1); one join with the links per page.

    The path is carried as columns p1..pk (k is a parameter, not a data size),
    so a link back into the path is seen without joining the pages visited so
    far. Adds _walked (pages walked) and _reason. With ``open_end`` a walk that
    could go on after page k gets reason 'continue' and its next page in _next;
    otherwise it gets 'limit' when page k has a next link.
    """
    state = starts
    for i in range(1, k + 1):
        step = links.select("crawl_id", F.col("page_id").alias(f"p{i}"),
                            F.col("next_url").alias(f"n{i}"), F.col("target").alias(f"t{i}"))
        state = state.join(step, ["crawl_id", f"p{i}"], "left")
        if i < k or open_end:
            target = F.col(f"t{i}")
            fresh = F.lit(True)
            for j in range(1, i + 1):
                fresh = fresh & (target != F.col(f"p{j}"))
            moves = F.col(f"p{i}").isNotNull() & F.col(f"n{i}").isNotNull() & target.isNotNull() & fresh
            state = state.withColumn(f"p{i + 1}" if i < k else "_next", F.when(moves, target))
    walked = F.lit(0)
    for i in range(1, k + 1):
        walked = walked + F.col(f"p{i}").isNotNull().cast("int")
    reason = F.lit(None).cast("string")
    for i in range(k, 0, -1):
        if i == k and not open_end:
            here = F.when(F.col(f"n{i}").isNull(), F.lit(LAST_PAGE)).otherwise(F.lit(LIMIT))
        else:
            here = (
                F.when(F.col(f"n{i}").isNull(), F.lit(LAST_PAGE))
                .when(F.col(f"t{i}").isNull(), F.lit(MISSING_PAGE))
            )
            if i == k:
                here = here.when(F.col("_next").isNotNull(), F.lit(CONTINUE))
            here = here.otherwise(F.lit(CYCLE))
        reason = F.when(walked == i, here).otherwise(reason)
    return state.withColumns({"_walked": walked.cast("int"), "_reason": reason})


def _path_pages(state: DataFrame, k: int, *keep: str) -> DataFrame:
    """One row per page of the path columns: crawl_id, _pos (1-based), page_id and ``keep``."""
    path = F.array(*[F.col(f"p{i}") for i in range(1, k + 1)])
    pages = state.select("crawl_id", *keep, F.posexplode(path).alias("_pos", "page_id"))
    return pages.where(F.col("page_id").isNotNull()).withColumn("_pos", (F.col("_pos") + 1).cast("int"))


def _walk_limited(facts: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """A walk of at most k pages as one lazy plan."""
    starts = start_pages(facts).select("crawl_id", F.col("page_id").alias("p1"))
    state = _chain(page_links(facts), starts, k, open_end=False)
    visited = _path_pages(state, k).select("crawl_id", F.col("_pos").alias("page_seq"), "page_id")
    ends = state.select("crawl_id", F.col("_walked").alias("pages_walked"), F.col("_reason").alias("stop_reason"))
    return visited, ends


def _walk_to_end(facts: DataFrame, chunk: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """A walk with no page limit, ``chunk`` pages per iteration.

    Each iteration walks every crawl still moving by up to ``chunk`` pages in
    one plan, then finds the first page of the chunk already visited in an
    earlier chunk (one semi-join) and ends the walk before it as a cycle. Each
    iteration is written with ``checkpoint()``, so the next reads files; the
    number of iterations is the longest chain divided by ``chunk``, rounded up.
    """
    links = page_links(facts)
    frontier = start_pages(facts).select("crawl_id", F.col("page_id").alias("p1"), F.lit(0).alias("_offset"))
    visited = None
    ends = []
    while True:
        state = _chain(links, frontier, chunk, open_end=True)
        if visited is None:
            state = state.withColumn("_cut", F.lit(None).cast("int"))
        else:
            seen = _path_pages(state, chunk).join(
                visited.select("crawl_id", "page_id"), ["crawl_id", "page_id"], "left_semi")
            state = state.join(seen.groupBy("crawl_id").agg(F.min("_pos").alias("_cut")), "crawl_id", "left")
        cut = F.col("_cut").isNotNull()
        state = state.withColumns({
            "_walked": F.when(cut, F.col("_cut") - 1).otherwise(F.col("_walked")),
            "_reason": F.when(cut, F.lit(CYCLE)).otherwise(F.col("_reason")),
        })
        state = state.persist().checkpoint()
        pages = _path_pages(state, chunk, "_offset", "_walked").where(F.col("_pos") <= F.col("_walked")).select(
            "crawl_id", (F.col("_offset") + F.col("_pos")).cast("int").alias("page_seq"), "page_id")
        visited = pages if visited is None else visited.unionByName(pages)
        ends.append(state.where(F.col("_reason") != CONTINUE).select(
            "crawl_id", (F.col("_offset") + F.col("_walked")).cast("int").alias("pages_walked"),
            F.col("_reason").alias("stop_reason")))
        frontier = state.where(F.col("_reason") == CONTINUE).select(
            "crawl_id", F.col("_next").alias("p1"), (F.col("_offset") + chunk).alias("_offset"))
        if frontier.isEmpty():
            break
    all_ends = ends[0]
    for e in ends[1:]:
        all_ends = all_ends.unionByName(e)
    return visited, all_ends
