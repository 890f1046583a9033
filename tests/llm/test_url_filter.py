"""Test URL rules on hand-computed cases, segmentation against exhaustive search, and the model on unseen hosts."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from basketlens.llm import url_filter
from basketlens.llm.queries import URL_RULES, url_verdicts
from basketlens.llm.url_filter import (
    Rule,
    filter_urls,
    fit_unigrams,
    fit_url_model,
    segment_into_words,
)
from tests.llm.corpora import make_documents, generate_text, table

PAGES_SCHEMA = "page_id bigint, url string"


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_unigrams(
        make_documents(
            spark, ["Quiet harbour lanterns, and crypto doubler schemes", None]
        )
    )


@pytest.fixture(scope="module")
def untrained(spark, lexicon):
    return fit_url_model(table(spark, [], PAGES_SCHEMA), lexicon)


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(1, 20)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def compute_cost(words):
        word_cost = url_filter._UNKNOWN_WORD_COST
        letter_cost = url_filter._UNKNOWN_LETTER_COST
        return sum(
            min(costs.get(word, 1e9), word_cost + letter_cost * len(word))
            for word in words
        )

    positions = range(1, len(name))
    boundary_sets = (
        bounds
        for n in range(len(name))
        for bounds in itertools.combinations(positions, n)
    )
    segmentations = [
        [name[a:b] for a, b in itertools.pairwise([0, *bounds, len(name)])]
        for bounds in boundary_sets
    ]
    assert segment_into_words(name, costs) in segmentations
    assert compute_cost(segment_into_words(name, costs)) == pytest.approx(
        min(map(compute_cost, segmentations))
    )


def test_parses_urls_and_applies_rules(spark, untrained):
    # All URLs are synthetic test data.
    cases = {
        "http://WWW.Example.NET/en/a?x=/b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/a": ("example.net", "/EN/a", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://example.com/de": ("example.com", "/de", None, "allow"),
        "://casino.org/fr/http://a.net/\nb": (
            "casino.org",
            "/fr/http://a.net/\nb",
            "org/fr/",
            "allow",
        ),
        "https://casino.example#/fr/": ("casino.example", "", None, "block"),
        "https://ÉCOLE.example/": ("École.example", "/", None, "allow"),
        "http://" + "q" * 50_000: ("q" * 50_000, "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = filter_urls(
        table(spark, enumerate(cases), PAGES_SCHEMA), untrained, URL_RULES
    ).collect()
    assert [row[1:5] for row in rows] == list(cases.values())


def test_rule_tie_breaking_with_null_and_duplicate_ids(spark, untrained):
    rules = [Rule("block", "test", "/ab"), Rule("allow", "a.test", "/")]
    rules += [Rule("allow", "b.test"), Rule("block", "b.test")]
    pages = table(
        spark,
        [(None, "x://a.test/ab"), (1, "x://b.test"), (1, "x://b.test")],
        PAGES_SCHEMA,
    )
    rows = filter_urls(pages, untrained, rules).collect()
    assert [(r.page_id, r.rule, r.verdict) for r in rows] == [
        (None, "a.test/", "allow"),
        *[(1, "b.test", "block")] * 2,
    ]
    assert filter_urls(pages.limit(0), untrained).collect() == []


def test_large_rule_set_matches_linear_scan(spark, draw, untrained):
    def generate_address(max_length):
        host = ".".join(
            draw.choices(["a", "b", "ab", ""], k=draw.randint(2, max_length))
        )
        return (
            host,
            ("/" + "".join(draw.choices("xy/", k=max_length)))[
                : draw.randint(0, max_length)
            ],
        )

    def find_best_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (best.host + best.path, best.verdict) if best else (None, "allow")

    rules = [
        Rule(draw.choice(["allow", "block"]), *generate_address(3)) for _ in range(120)
    ]
    rules += [Rule("block", f"site{n}.test") for n in range(50_000)]
    addresses = [
        *(generate_address(5) for _ in range(150)),
        ("www.site49999.test", "/"),
        ("site50000.test", "/"),
    ]
    pages = table(
        spark,
        enumerate(f"http://{host}{path}" for host, path in addresses),
        PAGES_SCHEMA,
    )
    rows = filter_urls(pages, untrained, rules).collect()
    assert [(row.rule, row.verdict) for row in rows] == list(
        itertools.starmap(find_best_match, addresses)
    )


def test_segments_hostnames_without_substring_false_positives(spark, untrained):
    names = [
        "bestcasinobonus",
        "cheappills24",
        "quietharbour",
        "essexnews",
        "alphabetgames",
    ]
    rows = filter_urls(
        table(
            spark, enumerate(f"http://{name}.example/" for name in names), PAGES_SCHEMA
        ),
        untrained,
    ).collect()
    assert [(" ".join(row.host_words), row.verdict) for row in rows] == [
        ("best casino bonus", "block"),
        ("cheap pills", "block"),
        ("quiet harbour", "allow"),
        ("essex news", "allow"),
        ("alphabet games", "allow"),
    ]


def test_trained_model_generalises_to_unseen_hosts(spark, draw, lexicon):
    def make_page(n, prefixes):
        is_bad = n % 4 == 0
        name = draw.choice(
            ["crypto", "doubler"] if is_bad else ["harbour", "garden", "library"]
        )
        return (
            n,
            f"http://{draw.choice(prefixes)}{name}.example/{'schemes' if is_bad else 'recipes'}/{n}",
            is_bad,
        )

    schema = f"{PAGES_SCHEMA}, bad boolean"
    train_df = table(
        spark,
        [*(make_page(n, ["my", "top", "the"]) for n in range(200)), (None, None, None)],
        schema,
    )
    test_pages = [make_page(n, ["super", "quiet", "zzkq"]) for n in range(100)]
    rows = filter_urls(
        table(spark, test_pages, schema), fit_url_model(train_df, lexicon, col("bad"))
    ).collect()
    assert [row.verdict == "block" for row in rows] == [
        is_bad for _, _, is_bad in test_pages
    ]


def test_preserves_rare_body_word_but_segments_host_mentioned_in_body(spark, tmp_path):
    # The pages and their URLs are synthetic test data.
    rows = [
        (
            0,
            "http://torrential.example/t%6Frrential",
            f"<title>News</title><p>Torrential {'rain ' * 600_000}</p>",
        ),
        (
            1,
            "http://bestcasinobonus.example/",
            "<script>bestcasinobonus</script>&copy; bestcasinobonus.example",
        ),
        (2, None, None),
    ]
    table(spark, rows, f"{PAGES_SCHEMA}, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [(row.host_words, row.path_words, row.verdict) for row in verdicts] == [
        (["torrential"], ["torrential"], "allow"),
        (["best", "casino", "bonus"], [], "block"),
        ([], [], "allow"),
    ]


def test_verdicts_match_for_in_memory_and_joined_lexicons(spark, draw):
    docs = make_documents(
        spark,
        [generate_text(draw, 500, language) for language in ("north", "south", "east")],
    )
    names = [
        generate_text(draw, 3, draw.choice(["north", "south", "east"])).replace(" ", "")
        for _ in range(60)
    ]
    pages = table(
        spark,
        enumerate(f"http://{a}.example/{b}" for a, b in itertools.pairwise(names * 2)),
        PAGES_SCHEMA,
    )
    in_memory, joined = (
        filter_urls(pages, fit_url_model(pages, fit_unigrams(docs, share)))
        for share in (0.0, 1.0)
    )
    assert sorted(in_memory.collect()) == sorted(joined.collect())
