"""URL filtering: host and path rules first, then an arbitrarily large canonical URL blocklist."""

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    translate,
    try_url_decode,
    when,
)

from ranktide.llm.bloom import MAX_BYTES, BloomFilter
from ranktide.llm.columns import temp_column_name, sanitize_text
from ranktide.storage import checkpoint_to_parquet

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = (
    r"(?i)^(utm_\w*|gclid|fbclid|msclkid|igshid|mc_cid|mc_eid|ref)(=|$)"
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_MATCH_SCHEMA = "struct<rule:string,verdict:string>"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def _normalize_path(path: Column) -> Column:
    """Percent-decode a path and resolve its empty, ``.`` and ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return aggregate(split(decoded, "/"), lit(""), apply_segment)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment and tracking parameters,
    normalizes the path and sorts the remaining query parameters.
    """
    host = regexp_replace(host_of(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", "")
    parameters = F.filter(
        split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETERS),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        host != "", concat_ws("?", concat(host, _normalize_path(path_of(url))), query)
    )


def _match_longest_rule(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching ``rule`` and ``verdict``. Ties prefer longer hosts, then block."""
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(
                _RULE_MATCH_SCHEMA
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
        )
    ]
    return coalesce(*reversed(cases), lit(None).cast(_RULE_MATCH_SCHEMA))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[Rule] = (),
    url: str = "url",
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to every row.

    The longest matching rule takes precedence. If none matches, a page is blocked if its canonical
    URL equals that of a ``url`` in ``blocklist``. A Bloom filter rules out most pages without a
    shuffle; only possible matches go through a shuffle hash join that removes false positives.

    A URL that is null or has no ``://`` has an empty host and path, is never listed and is allowed.
    Such blocklist entries are ignored, and the rest are deduplicated. Duplicate pages are
    preserved, an empty blocklist blocks nothing, and columns with the same names are overwritten.
    """
    blocked_urls = blocklist.select(
        canonical_url(sanitize_text("url")).alias("canonical_url")
    )
    blocked_urls = checkpoint_to_parquet(blocked_urls.dropna().distinct())
    bloom = BloomFilter(blocked_urls, max_bytes=max_filter_bytes)

    sanitized_url = sanitize_text(url)
    parsers = {"host": host_of, "path": path_of, "canonical_url": canonical_url}
    parsed = pages.withColumns(
        {name: parse(sanitized_url) for name, parse in parsers.items()}
    ).drop("listed")
    is_candidate = col("canonical_url").isNotNull() & bloom.might_contain(
        col("canonical_url")
    )
    joined = parsed.filter(is_candidate).join(
        blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash"),
        "canonical_url",
        "left",
    )
    df = parsed.filter(~is_candidate).unionByName(joined, allowMissingColumns=True)

    match_col = temp_column_name()
    is_listed = col("listed").isNotNull()
    df = df.withColumn(match_col, _match_longest_rule(rules, col("host"), col("path")))
    verdict = coalesce(
        df[match_col].verdict, when(is_listed, "block").otherwise("allow")
    )
    classified = df.withColumns(
        {"listed": is_listed, "rule": df[match_col].rule, "verdict": verdict}
    )
    return classified.drop(match_col)
