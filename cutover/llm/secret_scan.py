"""Detect credentials in text using regex rules and Shannon entropy.

The scan is a single projection of built-in functions, so it needs no shuffle or Python worker.
"""

import math
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.arrays import let
from cutover.llm.expressions import text_or_empty


class RegexRule(NamedTuple):
    """Flags matches of a Java regex whose capture ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


class EntropyRule(NamedTuple):
    """Flags runs of ``alphabet`` in which any ``window`` reaches ``min_bits`` per character.

    A run must also match every pattern in ``needs``, which distinguishes keys from long words and
    from runs of a narrower alphabet.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    needs: tuple[str, ...] = ()


REGEX_RULES = (
    RegexRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=12,
    ),
    RegexRule("access", "AKIA[A-Z0-9]{14,}"),
    RegexRule("hex", "[0-9a-f]{16,}"),
)
# Each threshold is two to three standard deviations below the mean entropy of a random window.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", hexdigits, 24, 3.0, ("[0-9]", "[a-fA-F]")),
    EntropyRule("entropy_upper", ascii_uppercase + digits, 20, 3.4, ("[0-9]", "[G-Z]")),
    EntropyRule("entropy_lower", ascii_lowercase + digits, 24, 3.6, ("[0-9]", "[g-z]")),
    EntropyRule(
        "entropy_base64",
        ascii_letters + digits + "+/_-",
        22,
        3.87,
        ("[0-9]", "[a-z]", "[A-Z]"),
    ),
)
# Known high-entropy false positives: UUIDs, integrity digests, placeholders, alphabet sequences
# and CamelCase identifiers.
ALLOWLIST_PATTERNS = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"^.*EXAMPLEKEY$",
    r"(?i)example|placeholder|changeme|dummy|redacted",
    r"(?i)abcdefghij|0123456789",
    r"^[a-z]*+([A-Z][a-z]{2,}+[0-9_]*+){3,30}$",
)

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, bits: double>>"
)
# Fixed-point unit for entropy sums, so that rounding error does not accumulate along a run.
_BIT_UNIT = 2**-32


def scan_secrets(
    docs: DataFrame,
    forms: Sequence[RegexRule] = REGEX_RULES,
    classes: Sequence[EntropyRule] = ENTROPY_RULES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Scan the ``text`` column and add ``secrets``, an array of ``(kind, start, end, bits)``.

    Offsets are in code points, with exclusive ends. Each regex rule in ``forms`` reports its
    leftmost non-overlapping matches. Each entropy rule in ``classes`` reports its high-entropy
    runs, with ``bits`` set to their maximum window entropy. Runs are searched for in *candidates*:
    maximal sequences of characters from any rule's alphabet. A slash-delimited segment of a
    candidate is skipped if it matches a pattern in ``allowed``, and the whole candidate is skipped
    if it matches one that starts with ``^``. The allowlist does not apply to regex rules. Spans may
    overlap, and are sorted by start, then by rule order.

    Null and empty texts have no secrets. Texts are never truncated. Rows are processed
    independently, so duplicates are kept and empty input yields empty output. All columns pass
    through, except that an existing ``secrets`` column is overwritten.
    """
    text = text_or_empty()
    span_arrays = [
        _find_regex_spans(text, rule, rank) for rank, rule in enumerate(forms)
    ]
    if classes:
        span_arrays.append(
            _find_entropy_spans(text, classes, allowed, first_rank=len(forms))
        )
    sorted_spans = F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *span_arrays))
    fields = ("kind", "start", "end", "bits")
    secrets = F.transform(
        sorted_spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    return docs.withColumn("secrets", secrets)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over a sliding ``window`` of characters.

    Returns null if ``run`` is shorter than the window. With ``c`` the count of each character, the
    entropy is ``log2(window) - sum(c * log2(c)) / window``. Sliding by one character changes two
    counts, and therefore two terms of the sum. The counts are packed as bit fields into a few
    64-bit words, because ``aggregate`` copies its whole accumulator at every step.
    """
    terms = [round(c * math.log2(c) / _BIT_UNIT) if c else 0 for c in range(window + 1)]
    term_deltas = F.array(
        *(F.lit(b - a).cast("bigint") for a, b in zip(terms, terms[1:]))
    )
    field_bits = window.bit_length()
    fields_per_word = 63 // field_bits
    zero = F.lit(0).cast("bigint")

    def get_bit_offset(char: Column) -> Column:
        def field_to_offset(field: Column) -> Column:
            return (field / fields_per_word).cast(
                "int"
            ) * 64 + field % fields_per_word * field_bits

        return let(F.position(char, F.lit(alphabet)) - 1, field_to_offset)

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def get_min_total(acc: Column) -> Column:
        return F.least(acc["least"], acc["total"])

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        entering = step["entering"]
        leaving = step["leaving"]

        def get_count(offset: Column) -> Column:
            field = F.call_function(
                "shiftright", counts[F.shiftright(offset, 6)], offset % 64
            )
            return field.bitwiseAND(2**field_bits - 1).cast("int")

        def get_increment(offset: Column, word_idx: Column) -> Column:
            in_word = (F.shiftright(offset, 6) == word_idx).cast("bigint")
            return F.call_function("shiftleft", in_word, offset % 64)

        was_full = leaving >= 0
        leaving_delta = F.when(was_full, term_deltas[get_count(leaving) - 1]).otherwise(
            0
        )
        delta = F.when(
            entering != leaving, term_deltas[get_count(entering)] - leaving_delta
        ).otherwise(0)
        new_counts = F.transform(
            counts,
            lambda word, i: word
            - get_increment(leaving, i)
            + get_increment(entering, i),
        )
        return build_state(
            new_counts, acc["total"] + delta, F.when(was_full, get_min_total(acc))
        )

    def build_steps(bit_offsets: Column) -> Column:
        def build_step(offset: Column, i: Column) -> Column:
            leaving = F.coalesce(F.get(bit_offsets, i - window), F.lit(-1))
            return F.struct(offset.alias("entering"), leaving.alias("leaving"))

        return F.transform(bit_offsets, build_step)

    zeros = F.array_repeat(zero, math.ceil(len(alphabet) / fields_per_word))
    initial_state = build_state(zeros, zero, F.lit(None).cast("bigint"))
    bit_offsets = F.transform(F.split(run, ""), get_bit_offset)
    min_total = F.aggregate(
        let(bit_offsets, build_steps), initial_state, slide_window, get_min_total
    )
    return F.when(
        F.length(run) >= window, math.log2(window) - min_total * (_BIT_UNIT / window)
    )


def _find_regex_spans(text: Column, rule: RegexRule, rank: int) -> Column:
    def has_min_length(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(secret if rule.group else match["value"]) >= rule.min_chars

    matches = F.filter(_find_matches(text, rule.pattern), has_min_length)
    return F.transform(
        matches, lambda match: _span_struct(match, rank, rule.kind, F.lit(None))
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[EntropyRule],
    allowed: Sequence[str],
    first_rank: int,
) -> Column:
    def apply_rule(candidate: Column, rank: int, rule: EntropyRule) -> Column:
        def score_run(run: Column) -> Column:
            return _span_struct(
                run,
                rank,
                rule.kind,
                max_window_entropy(run["value"], rule.alphabet, rule.window),
            )

        required_pattern = "^" + "".join(f"(?=.*{pattern})" for pattern in rule.needs)
        runs = _find_matches(
            candidate["value"],
            _build_run_pattern(rule.alphabet, rule.window),
            candidate["start"],
        )
        spans = F.transform(
            F.filter(runs, lambda run: run["value"].rlike(required_pattern)), score_run
        )
        return F.filter(spans, lambda span: span["bits"] >= rule.min_bits)

    def scan_candidate(candidate: Column) -> Column:
        return F.concat(
            *(
                apply_rule(candidate, *ranked_rule)
                for ranked_rule in enumerate(classes, first_rank)
            )
        )

    alphabet = "".join(rule.alphabet for rule in classes)
    candidates = _find_matches(
        text, _build_run_pattern(alphabet, min(rule.window for rule in classes))
    )
    return F.flatten(
        F.transform(_mask_allowlisted(candidates, allowed), scan_candidate)
    )


def _mask_allowlisted(candidates: Column, allowed: Sequence[str]) -> Column:
    """Drop allowlisted candidates, and mask allowlisted segments with spaces to preserve offsets."""

    def matches_any(value: Column, patterns: Sequence[str]) -> Column:
        return value.rlike("|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)")

    def mask_segment(segment: Column) -> Column:
        return F.when(
            matches_any(segment, allowed), F.repeat(F.lit(" "), F.length(segment))
        ).otherwise(segment)

    def mask_candidate(candidate: Column) -> Column:
        segments = F.transform(F.split(candidate["value"], "/"), mask_segment)
        return candidate.withField("value", F.array_join(segments, "/"))

    anchored = [pattern for pattern in allowed if pattern.startswith("^")]
    return F.transform(
        F.filter(
            candidates, lambda candidate: ~matches_any(candidate["value"], anchored)
        ),
        mask_candidate,
    )


def _build_run_pattern(alphabet: str, min_chars: int) -> str:
    escaped = "".join(rf"\x{{{ord(char):x}}}" for char in sorted(set(alphabet)))
    return f"[{escaped}]{{{min_chars},}}"


def _span_struct(match: Column, rank: int, kind: str, bits: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        bits.cast("double").alias("bits"),
    )


def _find_matches(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """Return ``(start, end, value)`` per match, using prefix sums of the gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            _prefix_sums(strides, F.size(values)),
            lambda value, end: F.struct(
                (end + offset - F.length(value)).alias("start"),
                (end + offset).alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums by doubling; appending to an array in ``aggregate`` would be quadratic."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(F.sequence(F.lit(0), F.floor(F.log2(size))), values, add_shifted)
