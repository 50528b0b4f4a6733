"""Extract the main text of web pages by removing boilerplate shared across a host's pages."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.llm.page_layout import Page, Zone
from qxbook.llm.texts import (
    Batches,
    compress_column,
    decompress,
    slice_batches,
    clean_text,
)
from qxbook.scaleout.joins import find_hot_keys, salted_lookup
from qxbook.scaleout.scratch import written

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"

# Sentinel subtree added to every page. No real hash equals it, so its count is the page count.
_WHOLE_PAGE = 0


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Per-zone minimum (count, fraction) of a host's pages for a subtree to be in its template.

    The threshold is low outside a marked-up article, to catch rotating menus and ads. Inside one it
    requires nearly all pages, because a paragraph quoted by many articles is still content.
    """

    around_article: tuple[int, float] = (2, 0.01)
    in_article: tuple[int, float] = (10, 0.8)
    unmarked_page: tuple[int, float] = (3, 0.3)


def learn_templates(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return a ``template`` per ``host``: the hashes of the subtrees that recur on its pages.

    All pages are used, but are deduplicated by content so that a frequently copied article is not
    mistaken for boilerplate. Each hash must appear on a minimum fraction of pages, so template size
    is bounded by a constant multiple of the average subtrees per page, regardless of host size.
    """
    host_pages_df = pages.select(_extract_host(), clean_text("html")).where(
        "host IS NOT NULL"
    )
    hashed_df = host_pages_df.mapInArrow(
        _hash_subtrees, "host string, content long, subtrees array<long>"
    )
    counts_df = written(
        hashed_df.select("host", "content", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("pages"))
        .where("pages > 1")
    )
    host_sizes_df = counts_df.where(F.col("subtree") == _WHOLE_PAGE).selectExpr(
        "host", "pages AS host_pages"
    )
    min_pages = F.lit(None)
    for zone in Zone:
        min_count, min_fraction = getattr(thresholds, zone.name.lower())
        in_zone = F.col("subtree").bitwiseAND(3) == zone.value
        zone_min_pages = F.greatest(
            F.lit(min_count), F.col("host_pages") * min_fraction
        )
        min_pages = F.when(in_zone, zone_min_pages).otherwise(min_pages)
    recurring_df = salted_lookup(counts_df, host_sizes_df, ["host"], "subtree").where(
        F.col("pages") >= min_pages
    )
    return written(
        recurring_df.groupBy("host").agg(F.collect_list("subtree").alias("template"))
    )


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the full ``html``'s main ``text`` and ``n_template_subtrees``.

    Removes the subtrees in the host's template. Frequency counts miss non-recurring boilerplate,
    such as reader comments or anything on a single-page host, so elements that the markup declares
    as boilerplate are also removed. The remaining blocks are joined by newlines in document order.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. A
    page whose URL is null or has no host has no template. Returns one row per input row, even for
    null or duplicate IDs; empty input returns an empty DataFrame. Large hosts are salted across
    tasks to avoid skew.
    """
    host_pages_df = pages.select(
        F.col("page_id").cast("long"), "url", _extract_host(), "html"
    )
    compressed_df = host_pages_df.withColumn(
        "html", compress_column(clean_text("html"))
    )
    joined_df = salted_lookup(
        compressed_df,
        templates,
        ["host"],
        "page_id, url",
        find_hot_keys(host_pages_df, ["host"]),
    )
    return joined_df.mapInArrow(
        _extract_batches,
        "page_id long, url string, text string, n_template_subtrees long",
    )


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _hash_subtrees(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        content_hashes, subtree_hashes = [], []
        for page in map(Page, batch["html"].to_pylist()):
            content_hashes.append(page.content_hash())
            subtree_hashes.append([_WHOLE_PAGE, *page.subtrees().values()])
        yield pa.record_batch(
            {
                "host": batch["host"],
                "content": content_hashes,
                "subtrees": subtree_hashes,
            }
        )


def _extract_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        template_cache, results = {}, []
        html_pages = decompress(batch["html"]).to_pylist()
        for host, hashes, html in zip(
            batch["host"].to_pylist(), batch["template"], html_pages
        ):
            if host not in template_cache:
                template_cache[host] = set(
                    hashes.values.to_numpy().tolist() if hashes.is_valid else ()
                )
            results.append(Page(html).main_text(template_cache[host]))
        columns = [batch["page_id"], batch["url"], *zip(*results)]
        yield pa.record_batch(
            columns, ["page_id", "url", "text", "n_template_subtrees"]
        )
