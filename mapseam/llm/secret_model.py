"""Character-level Markov models that distinguish random strings from words and identifiers."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

# The characters from '+' to 'z', which cover every character allowed in a candidate secret.
ALPHABET = [chr(code) for code in range(ord("+"), ord("z") + 1)]
# Common source code words, used to generate non-secret identifiers.
PROGRAM_WORDS = """
    abstract account action adapter address application array async attribute authentication
    background backup binary block buffer build bundle cache callback channel check class client
    column command component config connection content context controller copy count create current
    custom data default delete dependency description development dialog directory display document
    download element enable engine environment error event example exception execute export factory
    field file filter format framework function get global graph group handler header helper http
    image index initialize input install instance interface internal item job json key layout length
    library limit list load local log manager map maximum memory message method model module name
    network number object offset option output package page parameter parse path pool project
    property provider public query queue read record reference request resource response result
    retry row schema search security server service session set size source state status storage
    stream string system table task test thread timeout type update user utility validate value
    version view window worker write
""".split()
# Weight of the character-class backoff model in each transition probability.
_BACKOFF = 0.1
# Bigram log-likelihood ratios are clipped to about +/-4 bits and quantised to fit in seven bits.
_STEPS_PER_BIT, _MAX_STEPS = 16, 63


class SecretModel(NamedTuple):
    """Quantised log-likelihood ratios (secret vs. non-secret) for each character bigram."""

    weights: tuple[int, ...]

    def log_ratio(self, value: str) -> str:
        """Build SQL for the log-likelihood ratio, in bits, of 2 or more ``ALPHABET`` characters."""

        def read_byte(data: str, pos: str, bias: int) -> str:
            return f"(ascii(string(substring({data}, {pos}, 1))) - {bias})"

        weight_table = (
            f"X'{bytes(weight + _MAX_STEPS for weight in self.weights).hex()}'"
        )
        first, second = (
            read_byte("bytes", pos, ord(ALPHABET[0])) for pos in ("at - 1", "at")
        )
        weight = read_byte(
            weight_table, f"{first} * {len(ALPHABET)} + {second} + 1", _MAX_STEPS
        )
        total = f"aggregate(sequence(2, length(bytes)), 0L, (total, at) -> total + {weight})"
        return (
            f"transform(array(binary({value})), bytes -> {total})[0] / {_STEPS_PER_BIT}"
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit a first-order Markov chain per class from ``value, is_secret`` rows.

    Rows containing a null are ignored. Character bigrams are counted in Spark, so at most
    6,400 counts per class are collected to the driver.
    """
    bigram_pattern = f"(?=([{ALPHABET[0]}-{ALPHABET[-1]}]{{2}}))"
    bigrams = samples.filter("is_secret IS NOT NULL").selectExpr(
        "is_secret",
        f"explode(regexp_extract_all(value, r'{bigram_pattern}', 1)) AS pair",
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, bigram, count in (
        bigrams.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret][bigram] = count
    log_ratios = (
        round(_STEPS_PER_BIT * math.log2(p_secret / p_benign))
        for p_secret, p_benign in zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
    )
    return SecretModel(
        tuple(min(max(ratio, -_MAX_STEPS), _MAX_STEPS) for ratio in log_ratios)
    )


def labelled_samples(docs: DataFrame, sample_size: int = 200) -> DataFrame:
    """Generate synthetic ``value, is_secret`` training samples from an unlabelled corpus.

    Negative samples are words from the ``sample_size`` texts with the smallest hashes, alone
    or combined with ``PROGRAM_WORDS`` in common identifier styles. They also cover other key-like
    strings that a scan encounters: separator lines, borders, padding, alphabet sequences,
    constants and paths. Positive samples are hashes encoded in alphabets commonly used for keys.
    """
    hashes = docs.selectExpr("xxhash64(text) AS draw").distinct()
    max_hash = (
        hashes.orderBy("draw").limit(sample_size).selectExpr("max(draw)").first()[0]
    )
    word_pattern = r"(?<![\w+/=-])[A-Za-z]{2,}+(?![\w+/=-])"
    corpus_words = docs.filter(f"xxhash64(text) <= {max_hash or 0}").selectExpr(
        f"explode(regexp_extract_all(text, r'{word_pattern}', 0)) AS word", "2 AS uses"
    )
    terms = f"split('{' '.join(PROGRAM_WORDS)}', ' ')"
    program_words = docs.sparkSession.sql(
        f"SELECT explode({terms}) AS word, 32 AS uses"
    )
    seed_df = (
        corpus_words.union(program_words)
        .distinct()
        .selectExpr("word", "explode(sequence(1, uses)) AS use")
        .selectExpr(
            "word",
            f"{terms}[int(pmod(xxhash64(word, use, 1), {len(PROGRAM_WORDS)}))] AS term",
            "string(pmod(xxhash64(word, use, 2), 2100)) AS number",
            "xxhash64(word, use, 3) AS style",
            "unhex(sha2(word || use, 256)) AS digest",
        )
    )
    identifiers = (
        "word",
        "initcap(word)",
        "lower(word) || term",
        "lower(word) || initcap(term)",
        "initcap(term) || initcap(word)",
        "lower(word) || '_' || term",
        "upper(term || '_' || word)",
        "lower(word) || '-' || term",
        "'/' || term || '/' || word",
        "term || right(number, 2) || initcap(word)",
        "concat_ws('-', term, number, right(number, 2), lower(word))",
        "term || '_' || number || '_' || lower(word) || '/' || right(number, 2) || '/' || term",
    )
    alphanumerics = f"'{string.digits}{string.ascii_uppercase}{string.ascii_lowercase}'"
    character = f"substring({alphanumerics}, int(number) % 62 + 1, 1)"
    separator = "substring('-_/+', int(number) % 4 + 1, 1)"
    boilerplate = (
        f"repeat({separator}, 16)",
        f"repeat({character}, 8)",
        f"repeat({separator} || repeat('-', length(term) % 4 + 1), 3)",
        f"repeat({separator}, 2) || term || repeat({separator}, 2)",
        f"substring({alphanumerics}, int(number) % 55 + 1, 8)",
        "upper(concat_ws('_', left(word, 2), left(term, 4) || '/' || left(word, 3), term))",
        "upper(term || word)",
        "concat_ws('/', left(term, 3), term || right(number, 1), initcap(word))",
    )
    base64_expr = "left(base64(digest), 24)"
    secrets = (
        base64_expr,
        f"translate({base64_expr}, '+/', '-_')",
        f"upper(translate({base64_expr}, '+/', ''))",
        f"lower(translate({base64_expr}, '+/', ''))",
        "lower(left(hex(digest), 24))",
    )
    sample_exprs = (
        f"elt(int(pmod(style, {len(styles)})) + 1, {', '.join(styles)}), {label}"
        for styles, label in (
            (identifiers, "false"),
            (boilerplate, "false"),
            (secrets, "true"),
        )
    )
    return seed_df.selectExpr(
        f"stack(3, {', '.join(sample_exprs)}) AS (value, is_secret)"
    )


def _transition_probabilities(counts: Mapping[str, int]) -> list[float]:
    """Compute all character transition probabilities, with backoff to character classes."""
    class_sizes = Counter(map(_kind, ALPHABET))
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_counts[_kind(first), _kind(second)] += count
        class_totals[_kind(first)] += count

    def estimate_probability(first: str, second: str) -> float:
        a, b = _kind(first), _kind(second)
        p_backoff = (
            (class_counts[a, b] + 1)
            / (class_totals[a] + len(class_sizes))
            / class_sizes[b]
        )
        p_bigram = (counts.get(first + second, 0) + p_backoff) / (
            char_totals[first] + 1
        )
        return (1 - _BACKOFF) * p_bigram + _BACKOFF * p_backoff

    return [
        estimate_probability(first, second) for first in ALPHABET for second in ALPHABET
    ]


def _kind(character: str) -> tuple[bool, bool, bool]:
    return character.islower(), character.isupper(), character.isdigit()
