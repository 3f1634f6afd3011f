"""Detect credentials with regex rules and Markov models of random strings versus identifiers.

Only DataFrame functions are used, and scanning requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """Group 1 of `pattern` is the secret. It must end the match and have length >= `min_length`."""

    kind: str
    pattern: str
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", "(AKIA[A-Z0-9]{16,})"),
    SecretRule("hex", "([0-9a-f]{24,})"),
)
# Matches any token long enough to be a key. The Markov models decide which ones are reported.
CANDIDATE_RULE = SecretRule("random", "([A-Za-z0-9+/_-]{16,})")

_ASCII_SIZE = 128
_SMOOTHING = 0.5
_ALPHABET_SIZE = 66


@dataclass(frozen=True)
class RandomnessModel:
    """Stores log2 P(b | a, random) - log2 P(b | a, ordinary) at 128 * a + b; a = 0 at the start."""

    log_ratios: tuple[float, ...]

    def bits_per_character(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a non-empty ASCII string, divided by its length."""
        lookup = F.from_json(F.lit(str(list(self.log_ratios))), "array<double>")
        total = F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, index: acc + lookup[index]
        )
        return total / F.length(token)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit two first-order character Markov chains on `text`, labelled by `is_random`.

    Rows with nulls or non-ASCII characters are skipped. At most 2 * 128 * 128 counts are collected
    to the driver. With no samples the chains are identical, and nothing is classified as random.
    """
    valid = samples.filter(
        F.col("text").rlike(r"^[\x01-\x7F]+\z") & F.isnotnull("is_random")
    )
    transitions = valid.select(
        "is_random", F.explode(_transitions(F.col("text"))).alias("step")
    )
    counts = {label: [0] * _ASCII_SIZE**2 for label in (True, False)}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    log_probs = zip(_log_probabilities(counts[True]), _log_probabilities(counts[False]))
    return RandomnessModel(
        tuple(round(random - ordinary, 3) for random, ordinary in log_probs)
    )


def generate_labelled_samples(docs: DataFrame, max_words: int = 100_000) -> DataFrame:
    """Generate synthetic training strings for a corpus with no hand-labelled samples.

    Ordinary identifiers are built in common naming styles from at most `max_words` word pairs in
    the corpus. Each pair also yields a random sample: its digest in a common key encoding.
    """
    texts = docs.select(text_or_empty().alias("text"))
    sample_modulus = docs.count() * 50 // max_words + 1
    sampled = texts.filter(F.pmod(F.xxhash64("text"), F.lit(sample_modulus)) == 0)
    word_pairs = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z]++ [a-z]++(?!\S)"), 0
    )
    pairs = sampled.select(F.explode(word_pairs).alias("pair")).distinct()
    pairs = pairs.orderBy(F.xxhash64("pair")).limit(max_words)

    pair, pair_hash = F.col("pair"), F.crc32("pair")
    snake = F.translate(pair, " ", "_")
    camel = F.translate(F.initcap(pair), " ", "")
    ordinary = [
        F.translate(pair, " ", ""),
        snake,
        camel,
        F.upper(snake),
        F.translate(pair, " ", "-"),
        F.translate(pair, " ", "/"),
        F.concat(snake, F.lit("_"), pair_hash % 2100),
    ]
    digest = F.sha1(pair)
    base64 = F.base64(F.unhex(F.left(digest, F.lit(36))))
    alphanumeric = F.translate(base64, "+/", "")
    random = [
        digest,
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
    ]

    def make_sample(styles: list[Column], is_random: bool) -> Column:
        text = F.elt((pair_hash % len(styles) + 1).cast("int"), *styles)
        return F.struct(text.alias("text"), F.lit(is_random).alias("is_random"))

    return pairs.select(
        F.inline(F.array(make_sample(ordinary, False), make_sample(random, True)))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 1.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (start, end, kind) in code points.

    Each rule reports its leftmost non-overlapping matches. A candidate is reported as `random` if
    its log-likelihood ratio is at least `min_bits` per character, even if a rule also matches it;
    this distinguishes real keys from placeholders. The array is sorted by start, then in `RULES`
    order; `end` is exclusive. A span covers only the secret, or with `whole_matches` the full rule
    match, which for an assignment starts at the name.

    The array is empty for null or empty text. Rows are scanned independently and in full, so ids
    may be null or duplicated. Other columns are not read, and empty input gives an empty result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    rules = (*RULES, CANDIDATE_RULE)
    matched = texts.withColumns(
        {
            rule.kind: F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            for rule in rules
        }
    )

    def make_length_filter(rule: SecretRule) -> Callable[[Column], Column]:
        return lambda secret: F.length(secret) >= rule.min_length

    def is_random(secret: Column) -> Column:
        return model.bits_per_character(secret) >= min_bits

    rule_spans = (
        _find_secret_spans(rule, rank, make_length_filter(rule), whole_matches)
        for rank, rule in enumerate(RULES)
    )
    spans = F.sort_array(
        F.concat(*rule_spans, _find_secret_spans(CANDIDATE_RULE, len(RULES), is_random))
    )
    kinds = F.lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        kind = kinds[span["rank"]].alias("kind")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), kind)

    return matched.select("doc_id", F.transform(spans, label_span).alias("secrets"))


def _find_secret_spans(
    rule: SecretRule,
    rank: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return (start, rank, end) for each match of `rule` whose secret satisfies `predicate`.

    A match's end offset is the cumulative length of all gaps and matches up to and including it.
    """
    matches = F.col(rule.kind)
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    deltas = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    secrets = F.transform(
        matches, lambda match: F.regexp_extract(match, rule.pattern, 1)
    )

    def get_accepted_length(match: Column, secret: Column) -> Column:
        return F.when(predicate(secret), F.length(match if whole_matches else secret))

    def make_span(length: Column, end: Column) -> Column:
        span = F.struct(
            (end - length).alias("start"), F.lit(rank).alias("rank"), end.alias("end")
        )
        return F.when(length.isNotNull(), span)

    lengths = F.zip_with(matches, secrets, get_accepted_length)
    spans = F.array_compact(
        F.zip_with(lengths, _prefix_sums(deltas, F.size(matches)), make_span)
    )
    return F.when(F.size(matches) > 0, spans).otherwise(F.array())


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by doubling; appending to an array would take quadratic time."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(count))), values, add_shifted
    )


def _transitions(token: Column) -> Column:
    """Encode each character transition in an ASCII string as 128 * previous + current."""
    previous = F.split(F.concat(F.lit("\0"), F.left(token, F.length(token) - 1)), "")
    return F.zip_with(
        previous, F.split(token, ""), lambda a, b: F.ascii(a) * _ASCII_SIZE + F.ascii(b)
    )


def _log_probabilities(counts: list[int]) -> list[float]:
    totals = [
        sum(counts[row : row + _ASCII_SIZE])
        for row in range(0, len(counts), _ASCII_SIZE)
    ]
    return [
        math.log2(
            (count + _SMOOTHING)
            / (totals[i // _ASCII_SIZE] + _SMOOTHING * _ALPHABET_SIZE)
        )
        for i, count in enumerate(counts)
    ]
