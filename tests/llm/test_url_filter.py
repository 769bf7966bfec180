import random
from itertools import product

import duckdb
import pytest

from cotejo.llm.queries import url_verdicts
from cotejo.llm.url_filter import classify_urls, create_rule_table
from cotejo.statements import get_report_sql
from tests.checks import assert_same_rows, get_final_plan
from tests.llm.samples import is_native_plan, table, with_conflicting_columns

PAGE = "page_id bigint, url string"
RULE = "verdict string, host string, path string"
HOSTS = "test a.test A.B.test aa.test b.test É.test a.test. a.test:80 .test".split()
PATHS = ["", "/", "/e", "/en", "/en/", "/EN/", "/en/é/1", "/a"]
URL_SUFFIXES = ["", "?u=y://b.test/", "#/en"]


def reference_verdict(url, rules):
    host_and_path = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + path_prefix), verdict, len(rule_host), rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


@pytest.mark.parametrize("tuning", [{}, {"prefix_bits": 2, "broadcast_bytes": 0}])
def test_verdicts_match_brute_force(spark, tuning):
    rng = random.Random(len(tuning))
    urls = ["".join(parts) for parts in product(["x://"], HOSTS, PATHS, URL_SUFFIXES)]
    urls += [
        None,
        "",
        "a.test/en/",
        "://",
        "x:///en",
        "x://" + "a." * 5000 + "test" + "/en" * 5000,
    ]
    pages = [*enumerate(urls), (None, urls[3]), (3, urls[3])]
    patterns = rng.sample(
        list(product(["test", "a.test", "a.b.test", "b.test"], PATHS)), 16
    )
    rules = [(rng.choice(["allow", "block"]), *pattern) for pattern in patterns * 2]
    raw_rules = [(verdict, host.upper(), path or None) for verdict, host, path in rules]
    raw_rules += [(None, "test", "/"), ("maybe", "test", "/")]
    raw_rules += [("block", None, "/"), ("block", "", "")]
    pages_df = with_conflicting_columns(table(spark, PAGE, pages))
    actual = classify_urls(pages_df, table(spark, RULE, raw_rules), **tuning)
    assert_same_rows(
        actual, [(page_id, *reference_verdict(url, rules)) for page_id, url in pages]
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = table(spark, PAGE, [(1, "x://a/")])
    rules_df = create_rule_table(spark, [("block", "a", "/")])
    default_verdicts_df = classify_urls(
        pages_df, create_rule_table(spark, []), default="block"
    )
    assert default_verdicts_df.collect() == [(1, "a", "/", None, "block")]
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_sample_verdicts_match_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{sample}/pages.parquet'")
    verdicts_df = url_verdicts(spark, sample)
    assert_same_rows(
        verdicts_df, connection.execute(get_report_sql(url_verdicts)).fetchall()
    )
    assert is_native_plan(get_final_plan(verdicts_df))
