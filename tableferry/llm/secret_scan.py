"""Detect and redact secrets using regex patterns and a token randomness model.

Two first-order character Markov models, one for random strings and one for ordinary identifiers,
are trained on labelled samples. A token is flagged as a secret if it is much more likely under the
random model. Everything runs as DataFrame expressions, and scanning needs no shuffle.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    greatest,
    initcap,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tableferry.llm.columns import (
    constant_array,
    let,
    find_matches,
    evaluate_once,
    prefix_scan,
    sanitize_text,
    sliding_windows,
    with_struct_fields,
)
from tableferry.llm.sampling import bounded_sample

# The prefix of a secret assignment (such as "password="), and the value that follows it.
ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
ASSIGNED_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]+"
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = r"[0-9a-f]{24,}"

# Span kinds in tie-breaking order. The last one is detected by the randomness model.
SECRET_KINDS = ("assign", "access", "hex", "random")

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_TOKEN_CHARACTER_PATTERN = r"[A-Za-z0-9+/_-]"
_ASCII = 128
# Interpolation weight of the character-class transition probability. Smoothing keeps words in
# languages missing from the training samples from being classified as random.
_CLASS_SMOOTHING_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """log P(random) - log P(ordinary) for each ASCII character pair, with detection thresholds.

    A token of at least ``min_length`` characters is a secret if its log ratio meets both
    ``min_total`` and ``min_per_character``, in nats.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_total: float = 12.0
    min_per_character: float = 0.4

    def is_random(self, token: Column) -> Column:
        """Return whether an ASCII token is classified as random."""
        lookup_table = constant_array(self.log_ratios)
        total = aggregate(
            _transitions(token), lit(0.0), lambda acc, pair: acc + lookup_table[pair]
        )
        return total >= greatest(
            F.length(token) * self.min_per_character, lit(self.min_total)
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train the model on all ``token, is_random`` rows, ignoring rows that contain a null.

    Unless both classes have samples, the model detects nothing and only the regex patterns apply.
    """
    segments = explode(find_matches(col("token"), f"{_TOKEN_CHARACTER_PATTERN}+"))
    count_rows = (
        samples.filter(isnotnull("is_random"))
        .select("is_random", segments.alias("piece"))
        .select("is_random", explode(_transitions(col("piece"))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    counts = {False: Counter(), True: Counter()}
    for is_random, pair, count in count_rows:
        counts[is_random][chr(pair // _ASCII), chr(pair % _ASCII)] = count
    log_ratios = [0.0] * _ASCII**2
    if all(counts.values()):
        ordinary_probs = _transition_probabilities(counts[False])
        random_probs = _transition_probabilities(counts[True])
        for (first, second), prob in random_probs.items():
            pair = ord(first) * _ASCII + ord(second)
            log_ratios[pair] = math.log(prob / ordinary_probs[first, second])
    return RandomnessModel(tuple(log_ratios))


def generate_training_tokens(
    docs: DataFrame, max_documents: int = 300, max_per_label: int = 10_000
) -> DataFrame:
    """Generate synthetic ``token, is_random`` training rows from a bounded sample of documents.

    Use this when no labelled data is available. Ordinary tokens are corpus words, alone or combined
    to resemble identifiers and paths, plus numbers. Random tokens are digests encoded in alphabets
    commonly used for keys. Each class has at most ``max_per_label`` rows, regardless of text length.
    """
    words = bounded_sample(
        docs.select(sanitize_text().alias("text")), max_documents
    ).select(
        evaluate_once(
            find_matches(col("text"), r"(?<![A-Za-z0-9])[A-Z]?[a-z]+(?![A-Za-z0-9])")
        ).alias("words")
    )
    trigrams = (
        words.select(explode(sliding_windows(col("words"), 3, array)).alias("triple"))
        .distinct()
        .orderBy(xxhash64(reverse("triple")))
        .limit(max_per_label)
    )
    first, second, third = (col("triple")[i] for i in range(3))
    joined = array_join("triple", "_")
    numeric_hash = pmod(xxhash64("triple"), lit(10**16))
    digest = sha2(joined, 256)
    base64 = F.base64(unhex(digest))
    ordinary_variants = [
        first,
        upper(first),
        concat(first, lower(second)),
        concat(first, initcap(second), initcap(third)),
        concat(initcap(first), initcap(second), numeric_hash % 100),
        concat_ws("-", first, second, numeric_hash % 10_000, numeric_hash % 97),
        concat_ws("/", first, second, third),
        joined,
        upper(joined),
        numeric_hash.cast("string"),
    ]
    random_variants = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        upper(translate(base64, "+/", "")),
        lower(translate(base64, "+/", "")),
    ]

    def choose_variant(variants: list[Column], is_random: bool) -> Column:
        token = elt(pmod(F.hash("triple"), lit(len(variants))) + 1, *variants)
        return struct(token.alias("token"), lit(is_random).alias("is_random"))

    return trigrams.select(
        inline(
            array(
                choose_variant(ordinary_variants, False),
                choose_variant(random_variants, True),
            )
        )
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add a ``secrets`` column of ``kind, start, end`` spans.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by
    ``SECRET_KINDS`` order, and may overlap. An ``assign`` span runs from the name, such as
    ``token``, to the end of its value. A ``random`` span is omitted if a regex span already
    contains it. Null and empty texts have no spans, and duplicate rows get the same spans.
    """
    return with_struct_fields(
        docs,
        struct(
            let(sanitize_text(), lambda text: _find_secret_spans(text, model)).alias(
                "secrets"
            )
        ),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mark: str = "[SECRET]"
) -> DataFrame:
    """Replace each range of ``text`` covered by secret spans with ``mark``. Null text stays null.

    For assignments, only the value is redacted and the name is preserved.
    """

    def redact(text: Column) -> Column:
        return let(
            _find_secret_spans(text, model, values_only=True),
            lambda spans: when(size(spans) > 0, _redact_spans(text, spans, mark)),
        )

    text = coalesce(let(sanitize_text(), redact), col("text"))
    return with_struct_fields(docs, struct(text.alias("text")))


def _transitions(token: Column) -> Column:
    return let(
        split(token, ""),
        lambda characters: sliding_windows(
            characters, 2, lambda a, b: F.ascii(a) * _ASCII + F.ascii(b)
        ),
    )


def _transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate P(second | first) for all token character pairs, smoothed by character class."""
    alphabet, probs = "".join(_CHARACTER_CLASSES), {}
    outgoing_counts = {
        first: sum(counts[first, second] for second in alphabet) for first in alphabet
    }
    for from_class in _CHARACTER_CLASSES:
        class_total = sum(outgoing_counts[first] for first in from_class) + len(
            _CHARACTER_CLASSES
        )
        for to_class in _CHARACTER_CLASSES:
            pairs = [(first, second) for first in from_class for second in to_class]
            class_prob = (
                (sum(counts[pair] for pair in pairs) + 1) / class_total / len(to_class)
            )
            for pair in pairs:
                pair_prob = (counts[pair] + class_prob) / (outgoing_counts[pair[0]] + 1)
                probs[pair] = (
                    _CLASS_SMOOTHING_WEIGHT * class_prob
                    + (1 - _CLASS_SMOOTHING_WEIGHT) * pair_prob
                )
    return probs


def _find_secret_spans(
    text: Column, model: RandomnessModel, values_only: bool = False
) -> Column:
    def get_assignment_length(match: Column) -> Column:
        length = F.length(regexp_replace(match, f"^{ASSIGNMENT_PATTERN}", ""))
        return when(
            length >= MIN_ASSIGNED_LENGTH, length if values_only else F.length(match)
        )

    def get_random_token_length(match: Column) -> Column:
        return when(model.is_random(match), F.length(match))

    token_pattern = f"(?<!{_TOKEN_CHARACTER_PATTERN}){_TOKEN_CHARACTER_PATTERN}{{{model.min_length},}}={{0,2}}"
    pattern_spans = concat(
        _find_pattern_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN + ASSIGNED_VALUE_PATTERN,
            get_assignment_length,
        ),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN, F.length),
        _find_pattern_spans(text, "hex", HEX_KEY_PATTERN, F.length),
    )
    sorted_spans = sort_array(
        concat(
            pattern_spans,
            _find_pattern_spans(text, "random", token_pattern, get_random_token_length),
        )
    )

    def drop_contained_random_spans(spans: Column) -> Column:
        def to_output_span(span: Column, prev_max_end: Column) -> Column:
            should_report = (span["kind"] != "random") | (span["end"] > prev_max_end)
            fields = [span[name].alias(name) for name in ("kind", "start", "end")]
            return when(should_report, struct(*fields))

        return F.filter(
            zip_with(spans, _running_max_end(spans), to_output_span),
            lambda span: span.isNotNull(),
        )

    return let(sorted_spans, drop_contained_random_spans)


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return a span over the last ``length_fn(match)`` characters of each match, skipping nulls."""

    def build_spans(matches: Column, lengths: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern), matches, lambda a, b: F.length(a) + F.length(b)
        )
        spans = zip_with(
            prefix_scan(segment_lengths, operator.add),
            lengths,
            lambda end, length: struct(
                (end - length).alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("rank"),
                lit(kind).alias("kind"),
                end.alias("end"),
            ),
        )
        valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return when(array_max(lengths) > 0, valid_spans).otherwise(array())

    return let(
        find_matches(text, pattern),
        lambda matches: let(
            transform(matches, lambda match: length_fn(match)),
            lambda lengths: build_spans(matches, lengths),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Replace the spans with ``mark``, merging any that overlap.

    Slices a character array because each ``substring`` call would rescan the text.
    """
    starts = concat(spans["start"], array(F.length(text)))
    gaps = zip_with(
        _running_max_end(spans),
        starts,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    valid_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def build_redacted_text(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            return array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            )

        return array_join(transform(valid_gaps, extract_gap_text), mark)

    return let(split(text, ""), build_redacted_text)
