"""Regex- and dictionary-based detection of personal identifiers (PII), for use on executors."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_WORD_BEFORE = re.compile(r"(?<!\w)")
_NO_WORD_AFTER = re.compile(r"(?!\w)")


class Mention(NamedTuple):
    """The span of an entity in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    entity: str


class IdentifierPattern(NamedTuple):
    """A regex-based detector. ``identify`` normalises a match, or returns None if it is invalid.

    If ``pattern`` fails at the start of a ``lead`` match, it fails at every position within it.
    Skipping that span keeps the search linear in the length of the text.
    """

    kind: str
    pattern: str
    identify: Callable[[str], str | None]
    lead: str = "(?!)"

    def find(self, texts: pa.Array) -> Iterator[tuple[int, Mention]]:
        """Yield ``(text index, mention)`` pairs. Invalid matches are skipped, not rescanned."""
        find_matches = re.compile(f"({self.pattern})|{self.lead}").finditer
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            for match in find_matches(texts[text_idx].as_py()):
                if match[1] and (entity := self.identify(match[1])):
                    yield text_idx, Mention(self.kind, *match.span(), entity)


class PhraseMatcher:
    """Matches whole words and phrases, ignoring differences in case and whitespace.

    Uses a single Aho-Corasick automaton, so each text is scanned once for any number of phrases.
    """

    def __init__(self, kind: str, names: Sequence[str]):
        self.kind = kind
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for name in _fold_case(pa.array(names, pa.string())):
            self._automaton.add_word(" ".join(name.split()))
        self._automaton.make_automaton()

    def find(self, texts: pa.Array) -> Iterator[tuple[int, Mention]]:
        """Yield ``(text index, mention)`` pairs, keeping the longest match at each start offset."""
        for text_idx, text in enumerate(_fold_case(texts)):
            normalized = " ".join(text.split())
            if not (spans := list(self._whole_names(normalized))):
                continue
            # Map offsets back to the original text. Normalisation removed all whitespace except
            # the first character after each word.
            keep_mask = np.ones(len(text), bool)
            for extra_whitespace in re.finditer(r"(?<!\S)\s+", text):
                keep_mask[slice(*extra_whitespace.span())] = False
            original_offsets = np.flatnonzero(keep_mask)
            for start, end in spans:
                first, last = original_offsets[[start, end - 1]].tolist()
                yield text_idx, Mention(
                    self.kind, first, last + 1, normalized[start:end]
                )

    def _whole_names(self, text: str) -> Iterator[tuple[int, int]]:
        max_end_by_start, prev_end = {}, 0
        for last, length in self._automaton.iter(text):
            start, end = last + 1 - length, last + 1
            if _NO_WORD_BEFORE.match(text, start) and _NO_WORD_AFTER.match(text, end):
                max_end_by_start[start] = end
        for start, end in sorted(max_end_by_start.items()):
            if start >= prev_end:
                yield start, (prev_end := end)


def _fold_case(texts: pa.Array) -> list[str]:
    """Case-fold the texts while preserving character offsets.

    Uppercasing first unifies variants such as the regular and final forms of Greek sigma.
    """
    return pc.utf8_lower(pc.utf8_upper(texts)).fill_null("").to_pylist()


def _normalize_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _extract_digits(match: str, min_digits: int, max_digits: int) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if min_digits <= len(digits) <= max_digits else None


def _normalize_card_number(match: str) -> str | None:
    digits = _extract_digits(match, 12, 19)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits or ""))
    )
    passes_luhn = sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    return digits if passes_luhn else None


def _normalize_phone_number(match: str) -> str | None:
    return _extract_digits(match, 9, 15)


_EMAIL_LOCAL_PART = "[A-Za-z0-9._%+-]+"
IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        str.lower,
        _EMAIL_LOCAL_PART,
    ),
    IdentifierPattern("ip", r"[0-9]+(?:\.[0-9]+){3}", _normalize_ip_address, "[0-9]+"),
    IdentifierPattern("card", r"[0-9](?:[ -]?[0-9])+", _normalize_card_number),
    IdentifierPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number),
)


def find_mentions(
    texts: pa.Array, kinds: Sequence[IdentifierPattern | PhraseMatcher]
) -> dict[int, list[Mention]]:
    """Return mentions keyed by text index, sorted by start offset and then by order in ``kinds``.

    Texts without mentions are omitted. Matches of the same kind are leftmost and non-overlapping.
    """
    mentions_by_text = defaultdict(list)
    for matcher in kinds:
        for text_idx, mention in matcher.find(texts):
            mentions_by_text[text_idx].append(mention)
    return {
        text_idx: sorted(mentions, key=lambda mention: mention.start)
        for text_idx, mentions in mentions_by_text.items()
    }
