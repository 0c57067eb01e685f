"""Tests for per-site boilerplate line removal."""

import random

from shelfrank.llm import queries, queries_sql
from shelfrank.llm.line_dedup import remove_boilerplate, url_host
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    collect_sorted,
    documents,
    sort_rows,
    read_parquet_rows,
    with_colliding_columns,
)


def run_remove_boilerplate(spark, rows, **options):
    pages_df = with_colliding_columns(documents(spark, rows, "host string"), "n_lines")
    return collect_sorted(
        remove_boilerplate(pages_df, "host", **options).select(
            "doc_id", "text", "n_dropped"
        )
    )


def test_line_frequency_is_computed_per_site(spark):
    shop_pages = ["Cart\nshoes\nhalf", " Cart\r\n\nhats\nCart", "half\nCart", "socks"]
    blog_pages = ["Cart\na", "Cart\nb", "c", "d", "e"]
    rows = [(i, text, "shop") for i, text in enumerate(shop_pages)] + [
        (i, text, "blog") for i, text in enumerate(blog_pages, 4)
    ]
    expected_shop = [
        (0, "shoes\nhalf", 1),
        (1, "\nhats", 2),
        (2, "half", 1),
        (3, "socks", 0),
    ]
    expected_blog = [(i, text, 0) for i, text in enumerate(blog_pages, 4)]
    assert (
        run_remove_boilerplate(spark, rows, max_ratio=0.5, min_pages=2)
        == expected_shop + expected_blog
    )


def test_duplicate_pages_and_small_sites_are_unchanged(spark):
    rows = [(i, "viral\narticle", "big") for i in range(6)] + [
        (6, "menu\na", "tiny"),
        (7, "menu\nb", "tiny"),
    ]
    assert run_remove_boilerplate(spark, rows, min_pages=3) == [
        (i, text, 0) for i, text, _ in rows
    ]


def test_handles_nulls_duplicate_ids_and_long_pages(spark):
    long_page = "\n".join(f"menu\nline {i}" for i in range(30_000))
    rows = [
        (None, "menu\na", None),
        (1, "b\nmenu", None),
        (1, "menu", None),
        (1, "menu", None),
        (2, None, None),
    ]
    rows += [(3, "", None), (4, long_page, None)]
    expected = [
        (None, "a", 1),
        (1, "b", 1),
        (1, "", 1),
        (1, "", 1),
        (2, None, 0),
        (3, "", 0),
    ]
    assert run_remove_boilerplate(spark, rows, min_pages=2) == sort_rows(
        [*expected, (4, long_page.replace("menu\n", ""), 30_000)]
    )


def test_parses_hosts_from_urls_and_preserves_extra_columns(spark):
    urls = [
        "HTTPS://Ann@Shop.Example:8080/a?b@c",
        "//shop.example",
        "http://[::1]/",
        "no url",
        None,
    ]
    pages_df = with_colliding_columns(
        documents(
            spark, [(i, f"menu\n{i}", url) for i, url in enumerate(urls)], "url string"
        )
    )
    result_df = remove_boilerplate(pages_df, url_host("url"), min_pages=2).orderBy(
        "doc_id"
    )
    hosts, texts, sites = zip(
        *result_df.select(url_host("url"), "text", "site").collect()
    )
    assert hosts == ("shop.example", "shop.example", "[::1]", None, None)
    assert (texts, set(sites)) == (("0", "1", "menu\n2", "3", "4"), {"site"})


def test_empty_input_returns_no_rows(spark):
    assert run_remove_boilerplate(spark, []) == []


def test_query_matches_sql(spark, medium_dir):
    result = queries.line_dedup(spark, medium_dir).toArrow()
    assert_same_rows(result, run_sql(queries_sql.BOILERPLATE_REMOVAL_SQL, medium_dir))
    assert sum(result["n_dropped"].to_pylist()) > 0


def reference_remove_boilerplate(rows, max_ratio=0.01, min_pages=5):
    def get_distinct_lines(text):
        return {line.strip(" \t\r\f\v") for line in text.split("\n")} - {""}

    pages = [
        (host, get_distinct_lines(text))
        for text, host in {(text, host) for _, text, host in rows if text is not None}
    ]
    for doc_id, text, host in rows:
        site_pages, lines = [
            page_lines for page_host, page_lines in pages if page_host == host
        ], ([] if text is None else text.split("\n"))
        page_counts = [
            sum(
                content in page
                for content in get_distinct_lines(line)
                for page in site_pages
            )
            for line in lines
        ]
        retained_lines = [
            line
            for line, n in zip(lines, page_counts)
            if n < min_pages or n / len(site_pages) <= max_ratio
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_matches_reference_on_random_sites(spark):
    rng = random.Random(0)
    lines = ["", " ", "menu", " menu\r", "Menu", *(f"line {i}" for i in range(25))]
    texts = [
        None,
        *("\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(120)),
    ]
    rows = [
        (rng.randrange(250), rng.choice(texts), rng.choice([None, "a", "a", "a", "b"]))
        for _ in range(300)
    ]
    assert run_remove_boilerplate(spark, rows, max_ratio=0.2) == sort_rows(
        reference_remove_boilerplate(rows, max_ratio=0.2)
    )


def test_query_matches_reference(spark, medium_dir):
    expected = reference_remove_boilerplate(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text", "source")
    )
    assert collect_sorted(
        queries.line_dedup(spark, medium_dir).select("doc_id", "text", "n_dropped")
    ) == sort_rows(expected)
