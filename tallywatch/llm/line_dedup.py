"""Remove boilerplate lines that repeat across too many pages of a site.

Line frequency is computed per site: a menu line on most pages of a small site is removed, while
the same line on one page of another site is kept. Only Spark SQL functions are used. Lines are
counted by 64-bit hash, so counting does not shuffle any text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallywatch.llm.expressions import (
    evaluate_once,
    column,
    count_at_most,
    sanitized_text,
)
from tallywatch.llm.rows import salted_left_join, row_as_struct
from tallywatch.operators.joins import lookup
from tallywatch.sources.scratch import materialize

BOILERPLATE_RATIO = 0.05
MIN_PAGES = 3
# Broadcast site totals and line hashes up to this many values; use a salted join above it.
MAX_BROADCAST_VALUES = 1_000_000

_OUTPUT_COLUMNS = ("text", "n_lines", "n_removed")


def find_boilerplate_lines(
    pages: DataFrame,
    site: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return the ``site`` and ``line_hash`` of each boilerplate line.

    A line is boilerplate if it appears on more than ``ratio`` of its site's pages and on at least
    ``min_pages``. The ``pages`` column counts each page containing the line once, and
    ``site_pages`` is the site's total page count.
    """
    if not 0 < ratio <= 1:
        raise ValueError("the boilerplate ratio must be above 0 and at most 1")
    pages = pages.select(site.alias("site"), sanitized_text().alias("text"))
    site_totals = materialize(pages.groupBy("site").agg(count("*").alias("site_pages")))
    hashes = array_distinct(array_compact(transform(split("text", "\n"), _line_hash)))
    repeated_lines = (
        pages.select("site", explode(hashes).alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    use_broadcast = site_totals.count() <= max_broadcast_values
    line_stats = _join_site_stats(
        repeated_lines, site_totals, col("line_hash"), use_broadcast
    )
    return line_stats.filter(col("pages") / col("site_pages") > ratio)


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Remove site boilerplate from each row's ``text`` and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept, and
    retained lines keep their order and content. Null text is treated as empty, with no lines.
    Rows with null text and duplicate rows each count as a page. Null sites are grouped as one site.
    Other columns pass through unless they collide with an output column name. Empty input produces
    empty output.

    Args:
        site: the key that groups pages by site, such as the URL host.
    """
    boilerplate = find_boilerplate_lines(
        pages, site, ratio, min_pages, max_broadcast_values
    )
    # Each list has fewer than (average lines per page) / ratio entries, regardless of site size.
    hashes_by_site = materialize(
        boilerplate.groupBy("site").agg(
            sort_array(collect_list("line_hash")).alias("hashes")
        )
    )
    use_broadcast = (
        hashes_by_site.agg(F.sum(size("hashes"))).first()[0] or 0
    ) <= max_broadcast_values
    passthrough = pages.drop(*_OUTPUT_COLUMNS)
    rows = pages.select(site, row_as_struct(passthrough), sanitized_text()).toDF(
        "site", "row", "text"
    )
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    return (
        _join_site_stats(
            rows, hashes_by_site, struct(to_json("row"), "text"), use_broadcast
        )
        .select(
            "row", lines.alias("lines"), coalesce("hashes", array()).alias("hashes")
        )
        .withColumn(
            "kept",
            F.filter("lines", lambda line: ~_is_boilerplate_line(line, col("hashes"))),
        )
        .select(
            *(column("row")[name].alias(name) for name in passthrough.columns),
            array_join("kept", "\n").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("kept")).cast("long").alias("n_removed"),
        )
    )


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, returning null if it is blank."""
    trimmed = btrim(line, lit(" \t\x0b\f\r"))
    return evaluate_once(
        trimmed, lambda content: when(content != "", xxhash64(content))
    )


def _is_boilerplate_line(line: Column, hashes: Column) -> Column:
    is_match = evaluate_once(
        _line_hash(line), lambda h: get(hashes, count_at_most(hashes, h) - 1) == h
    )
    return coalesce(is_match, lit(False))


def _join_site_stats(
    df: DataFrame, site_stats: DataFrame, salt_key: Column, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return lookup(df, broadcast(site_stats), ["site"])
    return salted_left_join(df, site_stats, "site", salt_key)
