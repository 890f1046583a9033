"""Allow or block URLs using explicit rules, falling back to a classifier on host and path words.

Strings such as ``bestcasinobonus`` are segmented into their most likely words by the Viterbi algorithm
under a unigram model. Multinomial naive Bayes then scores the host and path words.
"""

from __future__ import annotations

import functools
import json
import math
import re
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    exp,
    explode,
    flatten,
    greatest,
    ifnull,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    to_json,
    translate,
    when,
)

from basketlens.llm.scratch import materialize_narrow_stage
from basketlens.llm.texts import map_texts, broadcast_model, text_or_empty, valid_text
from basketlens.llm.url_words import BLOCKED_WORDS, COMMON_WORDS, BENIGN_LOOKALIKES

ALLOW, BLOCK = "allow", "block"
SEED_WORDS = tuple(" ".join(BLOCKED_WORDS.values()).split())

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LETTER_RUN_PATTERN = r"[^\W\d_]+"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
# Skip tokens that are part of a host name. Once learned as a word, such a token would never be segmented.
_WORD_PATTERN = r"(?<!\p{L})\p{L}{3,}+(?![\p{L}\d-]{0,63}+\.[\p{L}\d])"
_MAX_WORD_LENGTH = 24
_BUILTIN_WORD_SHARE = 1e-4

# Base and per-letter cost of an out-of-vocabulary word, in nats.
_UNKNOWN_WORD_COST = 8.0
_UNKNOWN_LETTER_COST = 2.5

# Additive smoothing for every word in both classes; seed words get extra probability in the blocked class.
_SMOOTHING = 1e-4
_SEED_SHARE = 0.05


class Rule(NamedTuple):
    """A ``verdict`` for a ``host`` and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


class Lexicon(NamedTuple):
    """Unigram costs to broadcast, plus an optional ``(word, cost)`` table of the remaining rare words."""

    word_costs: Mapping[str, float]
    rare_words: DataFrame | None = None


@dataclass(frozen=True)
class UrlModel:
    """Unigram costs for segmentation, plus the prior and per-word log odds of blocking."""

    word_costs: Mapping[str, float]
    prior: float
    log_odds: Mapping[str, float]
    rare_words: DataFrame | None = None


def segment_into_words(
    token: str,
    word_costs: Mapping[str, float],
    rare_costs: Mapping[str, float] | None = None,
) -> list[str]:
    """Return the minimum-cost segmentation of ``token``; unknown substrings count as higher-cost words."""

    def get_cost(word: str) -> float:
        return (
            rare_costs[word]
            if rare_costs and word in rare_costs
            else word_costs.get(word, math.inf)
        )

    best = [(0.0, 0)]
    best_unknown = (math.inf, 0)
    for end in range(1, len(token) + 1):
        cost, start = min(best_unknown, (best[-1][0] + _UNKNOWN_WORD_COST, end - 1))
        best_unknown = cost + _UNKNOWN_LETTER_COST, start
        starts = range(max(0, end - _MAX_WORD_LENGTH), end)
        best.append(
            min(
                best_unknown,
                *((best[i][0] + get_cost(token[i:end]), i) for i in starts),
            )
        )
    words, end = [], len(token)
    while end:
        words.append(token[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract the full ``text`` from ``pages(html)``, stripping tags, scripts, styles, comments and entities."""
    return pages.select(
        regexp_replace(text_or_empty("html"), _MARKUP_PATTERN, " ").alias("text")
    )


def fit_unigrams(corpus: DataFrame, min_frequency: float = 2e-6) -> Lexicon:
    """Compute unigram costs, in nats, for the words in the full ``corpus(text)`` and the built-in words.

    Words with a relative frequency below ``min_frequency`` stay in a DataFrame, so a task holds at most
    ``1 / min_frequency`` learned words at any corpus size. The threshold does not affect results.
    Words shorter than three letters are not learned.
    """
    matches = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    counts = materialize_narrow_stage(
        corpus.select(explode(matches).alias("word")).groupBy("word").count(),
        "unigrams",
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    freqs = counts.filter(length("word") <= _MAX_WORD_LENGTH).select(
        "word", (col("count") / total).alias("share")
    )
    builtin_words = [*SEED_WORDS, *COMMON_WORDS.split(), *BENIGN_LOOKALIKES.split()]
    should_broadcast = (col("share") >= min_frequency) | col("word").isin(builtin_words)
    freq_by_word = dict(freqs.filter(should_broadcast).collect())
    for word in builtin_words:
        freq_by_word[word] = max(freq_by_word.get(word, 0), _BUILTIN_WORD_SHARE)
    rare_words = freqs.filter(~should_broadcast).select(
        "word", (-log("share")).alias("cost")
    )
    return Lexicon(
        {word: -math.log(freq) for word, freq in freq_by_word.items()},
        None if rare_words.isEmpty() else rare_words,
    )


def fit_url_model(
    pages: DataFrame,
    lexicon: Lexicon,
    is_blocked: Column | None = None,
    min_frequency: float = 1e-5,
) -> UrlModel:
    """Fit a naive Bayes model on the words of every URL in ``pages(url)``.

    Args:
        is_blocked: boolean label, null for unlabelled pages. If omitted, a page is labelled blocked when a
            host word is in ``SEED_WORDS``; the model then also learns the words that co-occur with them.
        min_frequency: words below this relative frequency in both classes are neutral, as smoothing would
            make them anyway. This limits the model to ``2 / min_frequency`` words plus the seed words.
    """
    extractor = broadcast_model(
        pages.sparkSession, dict(lexicon.word_costs), _make_feature_extractor
    )
    urls = pages.select(
        concat(*_parse_host_and_path()).alias("text"),
        lit(is_blocked).cast("boolean").alias("given"),
    )
    urls = _with_rare_words(urls, lexicon.rare_words)
    has_seed_word = exists("features", lambda feature: feature.isin(list(SEED_WORDS)))
    labelled = map_texts(urls, extractor, "features array<string>", ["given"]).select(
        (has_seed_word if is_blocked is None else col("given")).alias("blocked"),
        explode("features").alias("feature"),
    )
    counts = labelled.groupBy("feature").agg(
        count_if("blocked").alias(BLOCK), count_if(~col("blocked")).alias(ALLOW)
    )
    counts = materialize_narrow_stage(counts, "url-words")
    n_blocked, n_allowed = counts.filter(col("feature") == "").select(
        BLOCK, ALLOW
    ).first() or (0, 0)

    word_counts = counts.filter(col("feature") != "")
    totals = word_counts.agg(F.sum(BLOCK), F.sum(ALLOW)).first()
    freqs = [col(label) / (total or 1) for label, total in zip((BLOCK, ALLOW), totals)]
    frequent = (
        word_counts.filter(greatest(*freqs) >= min_frequency)
        .select("feature", *freqs)
        .collect()
    )
    likelihoods = dict.fromkeys(SEED_WORDS, (0.0, 0.0)) | {
        word: (p_block, p_allow) for word, p_block, p_allow in frequent
    }
    log_odds = {
        word: math.log(
            (p_block + _SMOOTHING + _SEED_SHARE * (word in SEED_WORDS))
            / (p_allow + _SMOOTHING)
        )
        for word, (p_block, p_allow) in likelihoods.items()
    }
    # Even with no blocked training examples, a single seed word must outweigh the prior.
    prior = (n_blocked + 1) / (n_allowed + 2) if n_blocked else 0.1
    return UrlModel(
        dict(lexicon.word_costs), math.log(prior), log_odds, lexicon.rare_words
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Assign a verdict to each row of ``pages(page_id, url)``; null and duplicate ids are passed through.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased; the path
    follows it up to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``, which
    is scored by the model's prior alone. The longest matching rule wins, with ties broken by longer host
    and then in favour of blocking. If no rule matches, a score of at least ``threshold`` blocks the URL.

    Rules are indexed by host, so the lookup cost per URL does not grow with the number of rules. The rules
    and the model together must fit into ``broadcast_bytes``.

    Returns ``page_id, host, path, rule, verdict, score, host_words, path_words``.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    payload = replace(model, rare_words=None), list(map(tuple, rules))
    classifier = broadcast_model(
        pages.sparkSession, payload, lambda args: _make_url_classifier(*args)
    )
    urls = pages.select("page_id", *_parse_host_and_path()).withColumn(
        "text", concat("host", "path")
    )
    schema = "rule string, ruling string, odds double, host_words array<string>, path_words array<string>"
    classified = map_texts(
        _with_rare_words(urls, model.rare_words),
        classifier,
        schema,
        ["page_id", "host", "path"],
    )
    verdict = coalesce(
        "ruling", when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    return classified.withColumn("score", 1 / (1 + exp(-col("odds")))).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "score",
        "host_words",
        "path_words",
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _with_rare_words(urls: DataFrame, rare_words: DataFrame | None) -> DataFrame:
    """Prefix each address in ``text`` with a JSON line of costs for the rare words contained in its tokens."""
    if rare_words is None:
        return urls.withColumn("text", concat(lit("{}\n"), "text"))

    def extract_tokens(addresses: pa.Array) -> tuple:
        return (
            [
                [*host, *path]
                for host, path in map(_extract_letter_runs, addresses.to_pylist())
            ],
        )

    urls = urls.withColumn("text", valid_text())
    tokens = map_texts(
        urls.select("text").distinct(),
        lambda: extract_tokens,
        "names array<string>",
        ["text"],
    )
    tokens = materialize_narrow_stage(
        tokens.select("text", explode(array_distinct("names")).alias("name")),
        "url-names",
    )
    substrings = explode(
        regexp_extract_all("name", lit(f"(?=(.{{3,{_MAX_WORD_LENGTH}}}))."), 1)
    )
    words = tokens.select("name").distinct().withColumn("tail", substrings)
    words = words.withColumn("length", explode(sequence(lit(3), length("tail"))))
    words = words.select("name", left("tail", "length").alias("word")).join(
        rare_words, "word"
    )
    by_token = words.groupBy("name").agg(
        collect_set(struct("word", "cost")).alias("costs")
    )
    costs = to_json(map_from_entries(array_distinct(flatten(collect_list("costs")))))
    by_address = (
        tokens.join(materialize_narrow_stage(by_token, "name-words"), "name")
        .groupBy("text")
        .agg(costs.alias("costs"))
    )
    urls_with_costs = urls.join(
        materialize_narrow_stage(by_address, "address-words"), "text", "left"
    )
    return urls_with_costs.withColumn(
        "text", concat_ws("\n", ifnull("costs", lit("{}")), "text")
    )


def _make_rule_matcher(
    rules: Sequence[tuple[str, str, str]],
) -> Callable[[str], tuple[str | None, str | None]]:
    """Build a function that maps a host and path to the name and verdict of the best matching rule, if any."""
    by_host: dict[str, dict[str, str]] = {}
    for verdict, host, path in sorted(rules, key=lambda rule: rule[0] == BLOCK):
        by_host.setdefault(host.lower(), {})[path] = verdict
    max_labels = max((host.count(".") + 1 for host in by_host), default=0)
    path_lengths = {len(path) for _, _, path in rules}

    def match_rule(address: str) -> tuple[str | None, str | None]:
        host = address.partition("/")[0]
        labels = host.rsplit(".", max_labels)
        path = address[len(host) :]
        domains = filter(
            by_host.__contains__, (".".join(labels[n:]) for n in range(len(labels)))
        )
        matches = [
            (domain, path[:n])
            for domain in domains
            for n in path_lengths
            if path[:n] in by_host[domain]
        ]
        if not matches:
            return None, None
        domain, prefix = max(
            matches, key=lambda match: (len(match[0]) + len(match[1]), len(match[0]))
        )
        return domain + prefix, by_host[domain][prefix]

    return match_rule


def _extract_letter_runs(address: str) -> tuple[list[str], list[str]]:
    """Return the alphabetic tokens of the host and of the path, excluding the host's last label (the TLD)."""
    host, _, path = address.partition("/")
    return re.findall(_LETTER_RUN_PATTERN, host.rsplit(".", 1)[0]), re.findall(
        _LETTER_RUN_PATTERN, unquote(path).lower()
    )


def _make_word_splitter(
    word_costs: Mapping[str, float],
) -> Callable[[str], tuple[list[str], list[str]]]:
    """Build a function that splits a ``_with_rare_words`` text into host words and path words."""
    # Caching by token is safe: every address includes the costs of all the rare words in its tokens.
    rare_costs: dict[str, float] = {}
    segment = functools.lru_cache(100_000)(
        lambda token: segment_into_words(token, word_costs, rare_costs)
    )

    def split_words(text: str) -> tuple[list[str], list[str]]:
        costs_json, _, address = text.partition("\n")
        rare_costs.clear()
        rare_costs.update(json.loads(costs_json))
        return tuple(
            [word for token in tokens for word in segment(token)]
            for tokens in _extract_letter_runs(address)
        )

    return split_words


def _make_feature_extractor(
    word_costs: Mapping[str, float],
) -> Callable[[pa.Array], tuple]:
    split_words = _make_word_splitter(word_costs)
    return lambda texts: (
        [_build_features(*split_words(text)) for text in texts.to_pylist()],
    )


def _make_url_classifier(
    model: UrlModel, rules: Sequence[tuple[str, str, str]]
) -> Callable[[pa.Array], tuple]:
    split_words = _make_word_splitter(model.word_costs)
    match_rule = _make_rule_matcher(rules)

    def classify_batch(batch: pa.Array) -> tuple:
        texts = batch.to_pylist()
        words = [split_words(text) for text in texts]
        addresses = [text.partition("\n")[2] for text in texts]
        log_odds_sums = (
            sum(model.log_odds.get(feature, 0.0) for feature in _build_features(*pair))
            for pair in words
        )
        return (
            *zip(*map(match_rule, addresses)),
            [model.prior + total for total in log_odds_sums],
            *zip(*words),
        )

    return classify_batch


def _build_features(host_words: Sequence[str], path_words: Sequence[str]) -> list[str]:
    """Return an empty feature used to count URLs, the host words, and the path words prefixed with a slash."""
    return ["", *host_words, *(f"/{word}" for word in path_words)]
