"""Tests for URL classification. All URLs are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from galecast.llm.queries import URL_RULES, url_verdicts
from galecast.llm.urls import UrlRule, classify_urls, seed_labels
from tests.llm.texts import collect_multiset, generate_prose, add_conflicting_columns

DEEP_PATH = "/a" * 20_000
URL_RULE_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/Uno?x#y": (
        "www.example.org",
        "/es/Uno",
        "example.org/es/",
        "block",
    ),
    "x://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
    "x://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
    "x://É.com:80/de/\nx": ("É.com:80", "/de/\nx", None, "allow"),
    "://com/de/": ("com", "/de/", "com/de/", "block"),
    "x://casino.com/fr/#/de/": ("casino.com", "/fr/", "com/fr/", "allow"),
    f"x://deep.test{DEEP_PATH}": ("deep.test", DEEP_PATH, None, "allow"),
}


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, junk boolean")
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    rows = [(page_id, url, None) for url in URL_RULE_CASES for page_id in (None, 1, 1)]
    classified_df = classify_urls(make_pages_df(spark, rows), URL_RULES, seed_labels())
    expected = Counter((page_id, *URL_RULE_CASES[url]) for page_id, url, _ in rows)
    assert (
        collect_multiset(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
    assert classify_urls(make_pages_df(spark, []), [], seed_labels()).isEmpty()


@pytest.fixture(scope="module")
def judged(spark):
    names = ["ann", "bob", "cem", "dee", "eli", "fay"]
    sections = ["tag", "label", "topic", "term"]
    labelled = [
        *((f"shop.test/item/{n}.html", False) for n in range(30)),
        *((f"shop.test/cart/{n}/", True) for n in range(30)),
        *(
            (f"shop.test/session/{n * 0x9E3779B97F4A7C15:020x}", True)
            for n in range(1, 9)
        ),
        *(
            (f"blog.test/{name}/{page}", page == "ads")
            for name in names
            for page in ("ads", "post")
        ),
        *(
            (f"farm.test/{section}/{n}", True if n == 0 else None)
            for section in sections
            for n in range(3)
        ),
        *((f"tie.test/{n}", True) for n in range(3)),
        ("lone.test/1", True),
    ]
    unlabelled = ["shop.test/item/99.html", "shop.test//cart/99", "other.test/cart/99"]
    unlabelled += ["blog.test/zoe/ads", "blog.test/zoe/post"]
    rows = [
        (n, f"x://{url}", is_junk)
        for n, (url, is_junk) in enumerate(
            labelled + [(url, None) for url in unlabelled]
        )
    ]
    results = classify_urls(
        make_pages_df(spark, rows),
        [UrlRule("allow", "shop.test", "/cart/7")],
        col("junk"),
    ).collect()
    return {
        row.url.removeprefix("x://"): (
            row.template,
            pytest.approx(row.purity),
            row.verdict,
        )
        for row in results
    }


def test_variable_segments_become_wildcards_per_host(judged):
    assert judged["shop.test/item/99.html"] == (
        "shop.test/item/{n}.html",
        1 / 32,
        "allow",
    )
    assert judged["shop.test//cart/99"] == ("shop.test/cart/{n}", 31 / 32, "block")
    assert judged["shop.test/session/00009e3779b97f4a7c15"] == (
        "shop.test/session/{id}",
        9 / 10,
        "block",
    )
    assert judged["other.test/cart/99"] == ("other.test/*/*", 1 / 2, "allow")
    assert judged["blog.test/zoe/ads"] == ("blog.test/*/ads", 7 / 8, "block")
    assert judged["blog.test/zoe/post"] == ("blog.test/*/post", 1 / 8, "allow")


def test_similar_branches_pool_labels_to_exceed_block_threshold(judged):
    assert judged["farm.test/tag/2"] == ("farm.test/*/{n}", 5 / 6, "block")


def test_smoothing_threshold_ties_and_allow_rules_prevent_blocking(judged):
    assert judged["lone.test/1"][1:] == (2 / 3, "allow")
    assert judged["tie.test/1"][1:] == (4 / 5, "allow")
    assert judged["shop.test/cart/7/"][1:] == (31 / 32, "allow")


def reference_templates(
    labelled: list[tuple[str, bool | None]],
) -> list[tuple[str, float]]:
    """Compute each URL's template and purity using a pure-Python prefix tree."""
    paths = [tuple(re.sub("[0-9]+", "{n}", url).split("/")) for url, _ in labelled]
    support = Counter(
        (path[0], *indexed_segment)
        for path in paths
        for indexed_segment in enumerate(path)
    )
    paths = [
        tuple(
            s if not n or support[path[0], n, s] >= 3 else "*"
            for n, s in enumerate(path)
        )
        for path in paths
    ]
    subtree_labels = defaultdict(list)
    descendant_labels = defaultdict(list)
    template_labels = defaultdict(list)
    for path, (_, is_junk) in zip(paths, labelled):
        for depth in range(1, len(path)) if is_junk is not None else ():
            subtree_labels[path[: depth + 1]].append(is_junk)
            descendant_labels[path[:depth]].append(is_junk)

    def is_similar_to_siblings(branch: tuple) -> bool:
        labels = subtree_labels[branch]
        pooled_labels = descendant_labels[branch[:-1]]
        if not 0 < len(labels) < len(pooled_labels):
            return False
        pooled_rate = sum(pooled_labels) / len(pooled_labels)
        n_sibling_labels = len(pooled_labels) - len(labels)
        rate_diff = (
            sum(labels) / len(labels)
            - (sum(pooled_labels) - sum(labels)) / n_sibling_labels
        )
        return rate_diff**2 <= 1.96**2 * pooled_rate * (1 - pooled_rate) * (
            1 / len(labels) + 1 / n_sibling_labels
        )

    templates = [
        "/".join(
            "*" if is_similar_to_siblings(p[: n + 1]) else s for n, s in enumerate(p)
        )
        for p in paths
    ]
    for template, (_, is_junk) in zip(templates, labelled):
        template_labels[template] += [] if is_junk is None else [is_junk]
    return [
        (
            template,
            (sum(template_labels[template]) + 1) / (len(template_labels[template]) + 2),
        )
        for template in templates
    ]


def test_templates_and_purities_match_reference(spark):
    rng, labelled = random.Random(0), []
    for _ in range(900):
        names = ["ads", "news", "shop", "p7", "p12", rng.choice("abcdefgh") * 2]
        segments = rng.choices(names, k=rng.randint(0, 3))
        is_junk = rng.choice(
            [None, *[rng.random() < (0.9 if "ads" in segments else 0.2)] * 3]
        )
        labelled.append(
            ("/".join([rng.choice(["a.test", "b.test", "c.test"]), *segments]), is_junk)
        )
    rows = [(n, f"x://{url}", is_junk) for n, (url, is_junk) in enumerate(labelled)]
    actual = (
        classify_urls(make_pages_df(spark, rows), [], col("junk"))
        .orderBy("page_id")
        .collect()
    )
    assert [
        (row.template, pytest.approx(row.purity)) for row in actual
    ] == reference_templates(labelled)


def test_content_labels_give_separate_verdicts_for_templates_on_same_host(
    spark, tmp_path
):
    article = f"<p>{generate_prose(1)}</p>"
    links = f'<a href="/">{generate_prose(2)}</a>' * 3
    hidden_html = f"<script>{generate_prose(3)}</script><!-- {generate_prose(4)} -->"
    junk_pages = [
        links + article,
        hidden_html,
        "<p>$$$ 777 %%%</p>" * 200 + article,
        "",
    ]
    rows = [(n, f"x://site.test/story/{n}", article) for n in range(12)] + [
        (50, "x://site.test/story/50", "")
    ]
    rows += [
        (100 + n, f"x://site.test/tag/{n}", html)
        for n, html in enumerate([*junk_pages * 3, article, None])
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_multiset(
        url_verdicts(spark, str(tmp_path)), "template", "purity", "verdict"
    ) == {
        ("site.test/story/{n}", 2 / 15, "allow"): 13,
        ("site.test/tag/{n}", 13 / 15, "block"): 14,
    }
