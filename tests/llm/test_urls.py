from pyspark.sql.functions import col

from ranktide.llm.bloom import BLOCK_BYTES, BloomFilter
from ranktide.llm.urls import Rule, canonical_url, classify_urls
from tests.comparison import assert_rows
from tests.llm.corpus import table


def make_urls_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls]).coalesce(2)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter(spark.range(20_000))
    matched_df = spark.range(220_000).filter(bloom.might_contain(col("id")))
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 400


def test_equivalent_urls_have_same_canonical_form(spark):
    canonical_by_url = {
        "HTTP://me@WWW.Site.example:80/a//b/../c/./?z=1&utm_x=2&a=3#f": "site.example/a/c?a=3&z=1",
        "https://site.example./%61/c?a=3&z=1": "site.example/a/c?a=3&z=1",
        "https://site.example:8080/A+b/%zz#x?y": "site.example:8080/A+b/%zz",
        "https://site.example?ref=x": "site.example",
        "site.example/a": None,
        "https:///a": None,
    }
    assert_rows(
        make_urls_df(spark, canonical_by_url).select("url", canonical_url(col("url"))),
        canonical_by_url.items(),
    )


def test_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"https://site.example/{n}" for n in range(2000)]
    blocklist_df = make_urls_df(
        spark, [f"http://www.site.example/{n}/?utm_id=1" for n in range(0, 4000, 2)]
    )
    classified_df = classify_urls(
        make_urls_df(spark, urls), blocklist_df, max_filter_bytes=8 * BLOCK_BYTES
    )
    assert_rows(
        classified_df.select("url", "verdict"), zip(urls, ["block", "allow"] * 1000)
    )


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = [
        Rule("allow", "com", "/"),
        Rule("block", "example.com", "/en/"),
        Rule("allow", "www.example.com", "/en/"),
    ]
    cases = [
        (
            "https://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?u=x://y/en/", "example.com", "", None, "allow"),
        ("https://É.example/en/", "É.example", "/en/", None, "block"),
    ]
    blocklist_df = make_urls_df(spark, [cases[2][0], cases[5][0]])
    classified_df = classify_urls(
        make_urls_df(spark, [case[0] for case in cases]), blocklist_df, rules
    )
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_handles_edge_case_rows(spark):
    long_url = "https://site.example/" + "a" * 200_000
    urls = [None, "", "no scheme", long_url, long_url]
    schema = "url string, listed int, host int, verdict int"
    pages_df = table(spark, schema, [(url, 1, None, 1) for url in urls])
    classified_df = classify_urls(pages_df, make_urls_df(spark, urls)).select(
        "host", "listed", "verdict"
    )
    assert_rows(
        classified_df,
        [("", False, "allow")] * 3 + [("site.example", True, "block")] * 2,
    )
    assert_rows(
        classify_urls(pages_df, make_urls_df(spark, [])).select("verdict"),
        [("allow",)] * 5,
    )
    assert (
        classify_urls(make_urls_df(spark, []), make_urls_df(spark, urls)).collect()
        == []
    )
