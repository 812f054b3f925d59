"""Tests for Bloom filter cascades and for URL rule matching, checked against a linear-scan reference."""

import random
import re

import pytest
from pyspark.sql.functions import col

from hirelens.errors import InputError
from hirelens.llm.bloom import BloomCascade
from hirelens.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    lower_ascii,
    get_preserved_columns,
    add_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string"


def reference_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, ALLOW))[2:]


def test_bloom_cascade_is_exact_over_its_universe_despite_per_level_false_positives(
    spark,
):
    universe_df = spark.range(30_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(
        universe_df.where("id % 10 = 0"), universe_df, bits_per_key=3
    )
    assert len(cascade.levels) > 4
    assert universe_df.where(cascade.levels[0].passes(col("key"))).count() > 4000
    assert universe_df.where(
        cascade.contains(col("key")) != (col("id") % 10 == 0)
    ).isEmpty()


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(16)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "org", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length):
        return "".join(["/", *rng.choices("xy/é", k=max_length)])[
            : rng.randint(0, max_length)
        ]

    rules = [
        (rng.choice([ALLOW, BLOCK]), generate_host(3), generate_path(4))
        for _ in range(120)
    ]
    urls = [
        f"http://{generate_host(4).upper()}{generate_path(6)}{rng.choice(['', '?/x', '#/y'])}"
        for _ in range(1500)
    ]
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    actual_rows = apply_url_rules(
        create_documents_df(spark, list(enumerate(urls)), PAGES_SCHEMA),
        rules_df,
        bits_per_key=3,
    ).collect()
    assert [row[2:] for row in actual_rows] == [
        reference_verdict(url, rules) for url in urls
    ]
    assert len({row.rule for row in actual_rows}) > 30


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    rules = [(BLOCK, "net", "/"), (ALLOW, "example.net", "/en/")]
    urls = [
        None,
        "",
        "example.net/",
        "://",
        "http://example.net",
        "http://example.net?x=/en/",
        "http://cabinet/",
    ]
    urls += [
        "a://B.Example.NET/en/?u=http://x/",
        "http://example.net/EN/",
        "http://example.net:80/",
    ] * 2
    urls += [
        "http://" + "a." * 100_000 + "net/" + "b/" * 100_000,
        "http://line\n.net/\n",
    ]
    actual_df = apply_url_rules(
        add_clashing_columns(
            create_documents_df(spark, [(None, url) for url in urls], PAGES_SCHEMA)
        ),
        create_rule_table(spark, rules),
    )
    assert actual_df.select("host", "path", "rule", "verdict").collect() == [
        reference_verdict(url, rules) for url in urls
    ]
    assert get_preserved_columns(actual_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "host",
        "path",
        "rule",
        "verdict",
    }


def test_plan_has_no_joins_shuffles_or_python_udfs(spark, capsys):
    apply_url_rules(
        spark.range(5).selectExpr("string(id) AS url"),
        create_rule_table(spark, [(BLOCK, "net", "/")]),
    ).explain()
    assert not re.search("Join|Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_empty_page_or_rule_table(spark):
    assert (
        apply_url_rules(
            create_documents_df(spark, [], PAGES_SCHEMA),
            create_rule_table(spark, [(BLOCK, "net", "/")]),
        ).collect()
        == []
    )
    pages_df = create_documents_df(spark, [(1, "http://example.net/")], PAGES_SCHEMA)
    assert apply_url_rules(
        pages_df, create_rule_table(spark, []), default=BLOCK
    ).first()[-2:] == (None, BLOCK)


@pytest.mark.parametrize(
    "rule",
    [
        ("deny", "net", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "net/x", ""),
        (BLOCK, "net", "x"),
    ],
)
def test_invalid_rule_raises_input_error(spark, rule):
    with pytest.raises(InputError, match="not a usable rule"):
        apply_url_rules(
            create_documents_df(spark, [], PAGES_SCHEMA),
            create_rule_table(spark, [rule]),
        )
