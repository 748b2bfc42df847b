"""Main text extraction from web pages using per-host consensus on container paths.

Scoring a page in isolation is unreliable, since its article may be shorter than its boilerplate.
Pages on a host share templates, so each page votes for the generalised path of its best container.
Spark aggregates the votes by host, and a second pass extracts text from the top-voted paths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from statframe.llm.corpus import text_or_empty
from statframe.llm.markup import Page
from statframe.llm.tasks import Columns, derive_columns
from statframe.operators.joins import join_lookup
from statframe.sources.workspace import checkpoint_to_parquet

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def host_paths(
    pages: DataFrame, least_votes: int = 2, least_share: float = 0.2
) -> DataFrame:
    """Return ``(host, paths)``: each host's consensus container paths, by descending vote count.

    A path needs at least ``least_votes`` votes and ``least_share`` of its host's total, so a host
    has at most ``1 / least_share`` paths. Ties are broken by path, ascending. Pages without a host
    or without prose do not vote. Votes are aggregated map-side, so large hosts do not cause skew.
    """
    if not 0 < least_share <= 1:
        raise ValueError(f"least_share must lie in (0, 1], not {least_share}")

    def find_best_paths(html: pa.Array) -> Columns:
        return [[Page(source).best_path() for source in html.to_pylist()]]

    host_pages = pages.select(
        _extract_host(), text_or_empty("html").alias("html")
    ).where("host <> ''")
    page_paths = derive_columns(
        host_pages, ["html"], find_best_paths, "path string"
    ).where("path IS NOT NULL")
    votes = checkpoint_to_parquet(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes")), "votes"
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = votes.where(col("votes") >= least_votes).join(host_totals, "host")
    winners = candidates.where(col("votes") / col("turnout") >= least_share)
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return checkpoint_to_parquet(
        winners.groupBy("host").agg(ranked["path"].alias("paths")), "host_paths"
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text, path, by_consensus)`` for each ``(page_id, url, html)`` row.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. HTML entities are decoded, whitespace within a block is collapsed,
    and blocks are separated by a blank line. Text comes from the first non-empty container in the
    host's ``paths`` (default: :func:`host_paths` of ``pages``), falling back to the page's own best
    path. If the host's container is present but empty, the page yields no text unless its markup
    identifies another article.

    Pages are parsed in full. Null, empty or textless HTML gives an empty text and a null path. A
    page with a null or hostless URL is scored in isolation. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output.
    """

    def extract_batch(html: pa.Array, winners: pa.Array) -> Columns:
        results = map(_extract_main_text, html.to_pylist(), winners.to_pylist())
        return [list(column) for column in zip(*results)]

    host_pages = pages.select(
        "page_id", "url", _extract_host(), text_or_empty("html").alias("html")
    )
    with_paths = join_lookup(
        host_pages, host_paths(pages) if paths is None else paths, ["host"]
    )
    output_schema = "text string, path string, by_consensus boolean"
    return derive_columns(
        with_paths.drop("host"), ["html", "paths"], extract_batch, output_schema
    )


def _extract_host() -> Column:
    return regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host")


def _extract_main_text(
    html: str, winners: Sequence[str] | None
) -> tuple[str, str | None, bool]:
    page = Page(html)
    for path in winners or ():
        if text := page.text_at(path):
            return text, path, True
    # If the host's container is empty, the next best candidate is usually a sidebar or footer.
    path = page.best_path(evident=any(map(page.has, winners or ())))
    return page.text_at(path) if path else "", path, False
