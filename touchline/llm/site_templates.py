"""Extract the main text of web pages by removing each site's template.

Every block of every page is hashed with its entire subtree, and the hashes are counted per host. A
subtree that appears on many of a host's pages is part of the template, regardless of its markup.
Boilerplate that varies between pages, such as ads and comments, is detected from its markup instead
(see `html_tree`).

Only hashes are shuffled for counting. A host's template has at most as many subtrees as its average
page divided by `min_share`, so it fits in one row regardless of the host's page count.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import strings, split_text_batches
from touchline.llm.corpus import checkpoint_rows
from touchline.llm.html_tree import Page
from touchline.operators.joins import lookup

# Minimum share and number of pages for a subtree to be removed even from inside an article.
_UNIVERSAL_SHARE, _UNIVERSAL_PAGES = 0.8, 5


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[^/?#]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def find_templates(
    pages: DataFrame, min_share: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Return the `common` and `universal` subtree hashes for each `host` that has a template.

    A subtree is common if it appears on at least `min_pages` and `min_share` of the host's pages.
    Pages are deduplicated by article text, so duplicates are not mistaken for a template.
    """
    host_pages = pages.select(
        extract_host("url").alias("host"), F.col("html").alias("text")
    ).dropna()
    page_hashes = host_pages.mapInArrow(
        _hash_pages, "host string, article long, subtrees array<long>"
    )
    distinct_pages = checkpoint_rows(
        page_hashes.groupBy("host", "article").agg(F.min("subtrees").alias("subtrees"))
    )

    host_totals = distinct_pages.groupBy("host").agg(F.count("*").alias("total"))
    subtrees = distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
    subtree_counts = subtrees.groupBy("host", "subtree").agg(
        F.count("*").alias("pages")
    )
    share = F.col("pages") / F.col("total")
    frequent_subtrees = lookup(
        subtree_counts.filter(F.col("pages") >= min_pages), host_totals, "host"
    )
    is_universal = (share >= _UNIVERSAL_SHARE) & (F.col("pages") >= _UNIVERSAL_PAGES)
    return (
        frequent_subtrees.filter(share >= min_share)
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("common"),
            F.collect_list(F.when(is_universal, F.col("subtree"))).alias("universal"),
        )
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of the full `html` for each row of `pages`.

    Character references are decoded, and whitespace within and between blocks collapses to a single
    space. Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on
    a best-effort basis. Pages with no host, or whose host has too few pages, have no template and
    rely on markup heuristics alone. By default, `templates` are detected from `pages`.
    """
    templates = (
        checkpoint_rows(find_templates(pages)) if templates is None else templates
    )
    html = F.col("html").alias("text")
    host_pages = pages.select("page_id", "url", extract_host("url").alias("host"), html)
    schema = pages.select("page_id", "url", html).schema
    return (
        host_pages.join(templates, "host", "left")
        .drop("host")
        .mapInArrow(_extract_text_batches, schema)
    )


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        article_hashes, subtree_hashes = [], []
        for page in map(Page, strings(batch["text"])):
            article_hashes.append(
                xxhash.xxh64_intdigest(page.main_text().encode()) >> 1
            )
            subtree_hashes.append(sorted(page.subtrees()))
        columns = [
            batch["host"],
            pa.array(article_hashes),
            pa.array(subtree_hashes, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, names=["host", "article", "subtrees"])


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        templates = zip(batch["common"].to_pylist(), batch["universal"].to_pylist())
        texts = [
            Page(html).main_text(set(common or ()), set(universal or ()))
            for html, (common, universal) in zip(strings(batch["text"]), templates)
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
