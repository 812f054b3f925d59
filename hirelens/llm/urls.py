"""URL allowlist and blocklist matching by host and path, using only Spark SQL expressions.

Each URL expands to a few candidate rule keys, each made of a host suffix and a path prefix. Bloom
filter cascades built over all candidate keys in the corpus determine exactly which keys match a
rule and which of those are blocked, so pages need no join or shuffle regardless of the rule count.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    left,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    translate,
    when,
)

from hirelens.errors import InputError
from hirelens.llm.bloom import BITS_PER_KEY, BloomCascade
from hirelens.llm.frames import long_array, text_or_empty
from hirelens.operators.frames import struct_array
from hirelens.runtime import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 2048

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for `apply_url_rules` from a short list of (verdict, host, path) tuples."""
    entries = struct_array(
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    )
    typed_entries = entries.cast(
        "array<struct<verdict:string, host:string, path:string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; empty if there is no `://`."""
    return _lower_ascii(regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_column: str = "url",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add each page's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has `verdict`, `host` and `path` columns, where `path` is empty or starts with `/`. A rule
    matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties
    broken by the longer host, and a rule with conflicting verdicts blocks. Unmatched pages, including
    those with a null or malformed URL, get a null `rule` and the `default` verdict.
    """
    valid_rules = _validate_rules(rules)
    # MAX_RULE_CHARS bounds the size of both collected sets.
    depths, lengths = valid_rules.agg(
        collect_set("depth"), collect_set("length")
    ).first()
    parsed_pages = pages.withColumns(
        {"host": url_host(url_column), "path": url_path(url_column)}
    )
    keys = _candidate_keys(col("host"), col("path"), sorted(depths), sorted(lengths))

    rule_filter = BloomCascade.build(
        valid_rules, parsed_pages.select(explode(keys).alias("key")), bits_per_key
    )
    blocklist = BloomCascade.build(
        valid_rules.filter(col("verdict") == BLOCK), valid_rules, bits_per_key
    )

    def pick_longer_key(best: Column, key: Column) -> Column:
        return when(F.length(best) > F.length(key), best).otherwise(key)

    matching_keys = F.filter(keys, lambda key: rule_filter.contains(key))
    verdict = (
        when(col("rule").isNull(), default)
        .when(blocklist.contains(col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    with_rule = parsed_pages.withColumn(
        "rule", aggregate(matching_keys, lit(None).cast("string"), pick_longer_key)
    )
    return with_rule.withColumn("verdict", verdict)


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate the rules and return each one's `verdict`, `key`, host `depth` and path `length`."""
    host = _lower_ascii(col("host"))
    path = text_or_empty("path")
    key = concat(host, path)
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
        & (F.length(key) <= MAX_RULE_CHARS)
    )
    if invalid_rule := rules.filter(~coalesce(is_valid, lit(False))).first():
        raise InputError(f"not a usable rule: {invalid_rule.asDict()}")
    depth = size(split(host, r"\."))
    return materialize(
        rules.select(
            "verdict",
            key.alias("key"),
            depth.alias("depth"),
            F.length(path).alias("length"),
        )
    )


def _candidate_keys(
    host: Column, path: Column, depths: list[int], lengths: list[int]
) -> Column:
    """Concatenate host suffixes and path prefixes of the given depths and lengths, shortest host first."""
    prefix_lengths = F.filter(
        long_array(lengths), lambda length: length <= F.length(path)
    )

    def build_keys_for_depth(depth: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -depth.cast("int"))
        return transform(
            prefix_lengths,
            lambda length: concat(suffix, left(path, length.cast("int"))),
        )

    return flatten(transform(long_array(depths), build_keys_for_depth))
