"""Generate labelled training pages for a crawl that has no manual labels.

Pages with a single ``<article>`` are labelled from that tag. Training on them alone would overfit
to the tag, so they are combined with synthetic pages in many layouts, whose labels are known.
"""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, size, struct

from tallywatch.llm.expressions import sanitized_text
from tallywatch.llm.html.dom import Node, parse_page
from tallywatch.llm.html.features import PageLayout
from tallywatch.llm.html.layouts import SyntheticPageBuilder
from tallywatch.llm.rows import seeded_sample
from tallywatch.llm.shards import map_shards

SAMPLED_PAGES = 200
SYNTHETIC_PAGES = 1_000


def bootstrap_labels(
    pages: DataFrame,
    n_sampled: int = SAMPLED_PAGES,
    n_synthetic: int = SYNTHETIC_PAGES,
    seed: int = 42,
) -> DataFrame:
    """Return ``html`` and ``main_blocks`` for up to ``n_sampled`` crawled pages and
    ``n_synthetic`` synthetic pages.
    """

    def label_pages(shard: pa.Array) -> list[list]:
        return [
            [extract_article_blocks(parse_page(html)) for html in shard.to_pylist()]
        ]

    def generate_pages(seeds: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    SyntheticPageBuilder(random.Random(s)).page()
                    for s in seeds.to_pylist()
                )
            )
        )

    sample_key = struct("page_id", "url")
    sample = seeded_sample(pages, sample_key, n_sampled, seed).select(
        sanitized_text("html").alias("html")
    )
    labelled = map_shards(
        sample, col("html"), label_pages, "main_blocks array<string>", ["html"]
    )
    ids = pages.sparkSession.range(n_synthetic)
    page_seed = concat_ws(":", lit(seed), "id")
    synthetic = map_shards(
        ids, page_seed, generate_pages, "html string, main_blocks array<string>"
    )
    return labelled.filter(size("main_blocks") > 0).unionByName(synthetic)


def extract_article_blocks(nodes: Sequence[Node]) -> list[str]:
    """Return the ``<article>`` text blocks, excluding link-heavy nodes and hinted boilerplate.

    The result is empty unless the page has exactly one ``<article>``.
    """
    articles = [index for index, node in enumerate(nodes) if node.tag == "article"]
    if len(articles) != 1:
        return []
    page, (article,) = PageLayout(nodes), articles
    content_indices = {article}
    for index in range(article + 1, page.last[article] + 1):
        is_link_heavy = 2 * page.link_chars[index] > page.chars[index]
        is_headline = page.place(index, page.title) in ("around", "at")
        is_boilerplate = (page.hints[index] or is_link_heavy) and not is_headline
        if nodes[index].parent in content_indices and not is_boilerplate:
            content_indices.add(index)
    return [nodes[index].text for index in sorted(content_indices) if nodes[index].text]
