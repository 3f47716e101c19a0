"""Apply URL allowlists and blocklists with a sort-merge range join.

With its labels reversed, ``www.example.org`` becomes ``org.example.www.``, so a domain and all its
subdomains form one key interval. Intervals are either nested or disjoint, so a sweep over rules and
URLs in key order needs only a stack of active domains.

The key space is split into ranges with equal URL counts, even within a skewed host, and each rule
is replicated to every range its interval overlaps. Rules are never broadcast, so the list may be of
any size.
"""

import json
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    left,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallywatch.llm.expressions import count_at_most, sanitized_text
from tallywatch.llm.rows import seeded_sample, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_RANGES_PER_PARTITION = 16
# Limit the size of the range bounds, which every task receives. Bounds affect only load balancing.
_MAX_CUTS, _MAX_CUT_LENGTH = 1 << 16, 280


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing ASCII."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule (host plus path) wins, and ties go to the longer host. An unmatched URL has a null rule and
    the ``default`` verdict. A null URL, or one without ``://``, has an empty host and path.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.

    Args:
        rules: ``host``, ``path`` (null means empty) and ``verdict``. A rule without a host, or with
            a verdict other than allow or block, is ignored. Conflicting verdicts resolve to block.
    """
    url = sanitized_text("url")
    urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    urls = urls.withColumn("key", _reversed_host())
    rules = (
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
        .groupBy(
            _lower_ascii(sanitized_text("host")).alias("host"),
            sanitized_text("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _reversed_host())
    )

    # A slash never occurs in a host and sorts immediately after the dot that ends every key.
    salted_key = concat("key", lit("/"), F.hex(xxhash64("page_id", "path")))
    interval_end = concat(left("key", F.length("key") - 1), lit("/"))
    bounds = _sample_range_bounds(urls.select(salted_key.alias("place")))
    rule_ranges = sequence(
        count_at_most(bounds, col("key")), count_at_most(bounds, interval_end)
    )
    entries = urls.withColumn("range", count_at_most(bounds, salted_key)).unionByName(
        rules.withColumn("range", explode(rule_ranges)), allowMissingColumns=True
    )
    schema = StructType([*entries.select("page_id", "host", "path").schema])
    return (
        entries.repartition("range")
        .sortWithinPartitions("range", "key", col("verdict").isNull())
        .mapInArrow(
            _sweep_sorted_partition,
            schema.add("rule", "string").add("verdict", "string"),
        )
        .fillna({"verdict": default})
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _sample_range_bounds(salted_keys: DataFrame) -> Column:
    """Sample range bounds from the salted URL keys and return them as a sorted constant array."""
    sample_size = min(
        get_shuffle_partitions(salted_keys) * _RANGES_PER_PARTITION, _MAX_CUTS
    )
    sample = seeded_sample(salted_keys, col("place"), sample_size, seed=0)
    bounds = {
        row[0] for row in sample.select(left("place", lit(_MAX_CUT_LENGTH))).collect()
    }
    return from_json(lit(json.dumps(sorted(bounds))), "array<string>")


class _ActiveDomain:
    """The rules for one host, held while the sweep is inside its key interval."""

    def __init__(self, key: str, host: str) -> None:
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _sweep_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match URL rows (null verdict) against the rules that precede them in the same range."""
    stack: list[_ActiveDomain] = []
    current_range = None
    for batch in batches:
        decisions = []
        columns = (
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "verdict")
        )
        for key_range, key, host, path, verdict in zip(*columns):
            if key_range != current_range:
                stack, current_range = [], key_range
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = [
                    match
                    for domain in reversed(stack)
                    for match in domain.fitting(path)
                ]
                decisions.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveDomain(key, host))
            stack[-1].add(path, verdict)
        result = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        for i, name in enumerate(("rule", "verdict")):
            result = result.append_column(
                name, pa.array([d[i] for d in decisions], pa.string())
            )
        yield result
