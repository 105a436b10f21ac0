"""Redact personal identifiers (PII) from texts, along with terms that could re-identify them.

An entity ``c`` has information content ``-log p(c)``. A term ``t`` reveals ``log p(c|t) / p(c)`` of
it (their pointwise mutual information), estimated from co-occurrence in the corpus. The ratio of
the two is the term's *disclosure* (Sánchez and Batet, "C-sanitized", JASIST 2016). A term
whose disclosure is too high is replaced by its most specific safe generalisation, or removed, even
in texts that never mention the entity.

Terms are lower-cased runs of letters and digits. Both terms and entities are counted by hash.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import MAX_BROADCAST_BYTES, hint_if_small, splittable_join
from cutover.functions.workers import register_pickle_by_value
from cutover.llm.expressions import fingerprint
from cutover.llm.identifiers import (
    IDENTIFIER_PATTERNS,
    Mention,
    PhraseMatcher,
    find_mentions,
)
from cutover.llm.words import (
    lengths_to_offsets,
    iter_chunks,
    combine_hashes,
    offsets_to_segment_ids,
    split_words,
    find_word_spans,
)
from cutover.storage.scratch import as_table

register_pickle_by_value(__name__)

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"
# A number is generalised by masking all but this many leading digits.
RETAINED_DIGIT_COUNTS = (4, 3, 2, 1)
# Approximate sample size for finding common terms. Reduces shuffling without affecting results.
SAMPLED_TEXTS = 20_000

# Length of the MinHash signature used to detect near-duplicate contexts.
_N_MARKS = 7
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Defines the protected entities and the thresholds at which a term reveals one.

    Entities are all e-mail addresses, IP addresses, card and phone numbers, plus the words and
    phrases in ``protected``. An entity's *context* in a document is the terms within ``reach``
    positions of its mentions. A term reveals an entity if its disclosure is at least
    ``max_disclosure`` and the pair has enough support: the term occurs in at least
    ``min_contexts`` deduplicated contexts, or it occurs in at least ``min_docs`` documents and is
    in the entity's context in every document that contains it.

    ``broader`` maps lower-case terms to the next more general word or phrase, e.g. a town to its
    region. Every task holds a copy of ``protected`` and ``broader``.
    """

    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    reach: int = 20
    max_disclosure: float = 0.8
    min_contexts: int = 3
    min_docs: int = 2

    def __post_init__(self):
        if self.reach < 0 or not 0 < self.max_disclosure <= 1:
            raise ValueError("needs reach >= 0 and 0 < max_disclosure <= 1")
        if isinstance(self.protected, str) or not all(map(str.split, self.protected)):
            raise ValueError("protected must be a list of words or phrases")

    def finder(self) -> Callable[[pa.Array], dict[int, list[Mention]]]:
        """Return ``find_mentions`` bound to this policy's entities. Build it once per task."""
        kinds = (
            (*IDENTIFIER_PATTERNS, PhraseMatcher(PROTECTED, self.protected))
            if self.protected
            else IDENTIFIER_PATTERNS
        )
        return partial(find_mentions, kinds=kinds)

    def generalisations(self, term: str) -> list[str]:
        """Return the generalisations of a term, from most to least specific."""
        if term not in self.broader and term.isascii() and term.isdecimal():
            return [
                term[:n_digits].ljust(len(term), "*")
                for n_digits in RETAINED_DIGIT_COUNTS
                if n_digits < len(term)
            ]
        hierarchy = [term]
        while (parent := self.broader.get(hierarchy[-1], term)) not in hierarchy:
            hierarchy.append(parent)
        return hierarchy[1:]


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    revealing: DataFrame | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Sanitise the ``text`` column of ``docs`` and add the ``spans`` that were replaced.

    A span is ``(kind, start, end, replacement)``, with code point offsets into the original text
    and an exclusive end. Its kind is an entity kind, ``GENERALISED`` or ``REMOVED``. Spans are
    sorted by start, then by kind. Overlapping spans are all replaced by the first one's
    replacement.

    ``revealing`` is the output of ``revealing_terms`` for any corpus, by default ``docs``. If its
    term hashes fit in ``max_bytes``, they are broadcast and no text is shuffled. Otherwise they
    are joined with the less common terms of each text.

    Null and empty texts are unchanged and have no spans. Texts are never truncated. IDs are not
    used, so duplicate rows get the same result. All other columns pass through, except that an
    existing ``spans`` column is overwritten. Empty input yields empty output.
    """
    if revealing is None:
        revealing = revealing_terms(docs, policy)
    terms = as_table(revealing.select("term").distinct(), "revealing-terms")
    passthrough = F.struct("*").withField("text", F.lit(""))
    rows = docs.select(passthrough.alias("row"), _valid_utf8_text())
    broadcast_hashes = None
    schema = f"{rows.schema.toDDL()}, spans {_SPANS_TYPE}"
    if 8 * terms.count() <= max_bytes:
        hashes = np.sort(terms.toArrow()["term"].to_numpy())
        broadcast_hashes = docs.sparkSession.sparkContext.broadcast(hashes)
    else:
        rows = _with_revealing_terms(rows, terms, policy)
    sanitised = rows.mapInArrow(
        partial(_sanitise_batches, policy=policy, shipped=broadcast_hashes), schema
    )
    row = (
        F.col("row").withField("text", F.col("text")).withField("spans", F.col("spans"))
    )
    return sanitised.select(row.alias("row")).select("row.*")


def revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the rows of ``compute_disclosures`` at or above ``policy.max_disclosure``."""
    return compute_disclosures(docs, policy).filter(
        F.col("disclosure") >= policy.max_disclosure
    )


def compute_disclosures(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``(entity, term, n_docs, n_contexts, disclosure)`` for pairs with enough support.

    ``term`` is a ``term_hash``. ``n_docs`` counts the texts that have the term in the entity's
    context. ``n_contexts`` is the same count with duplicate contexts sharing a total weight of one;
    otherwise every word of a boilerplate notice would appear to reveal the address in it. An entity
    mentioned in every text carries no information, so its disclosures are null. Null texts count
    as texts without terms.
    """
    texts = docs.select(_valid_utf8_text())
    schema = "entity binary, terms array<bigint>, marks array<bigint>"
    raw_contexts = texts.mapInArrow(partial(_extract_contexts, policy=policy), schema)
    raw_contexts = raw_contexts.withColumn(
        "context", fingerprint(*raw_contexts.columns)
    )
    contexts = as_table(
        _weight_contexts(as_table(raw_contexts, "mentions")), "contexts"
    )

    n_docs = F.col("n_docs")
    n_contexts = F.col("n_contexts")
    sums = F.sum(n_docs).alias("n_docs"), F.sum(n_contexts).alias("n_contexts")
    has_min_contexts = F.round(n_contexts) >= policy.min_contexts
    is_candidate = has_min_contexts | (n_docs >= policy.min_docs)
    entities = contexts.groupBy("entity").agg(*sums).filter(is_candidate)
    entities = entities.select(
        "entity", _deduplicated_share(F.lit(docs.count())).alias("prior")
    )
    pairs = (
        splittable_join(contexts, entities, ["entity"])
        .withColumn("term", F.explode("terms"))
        .groupBy("entity", "prior", "term")
        .agg(*sums)
    )
    pairs = as_table(pairs.filter(is_candidate), "co-occurrences")

    partial_counts = texts.mapInArrow(
        partial(_count_terms, policy=policy), "term bigint, n bigint"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n_with_term")
    )
    undisclosed_share = F.try_divide(
        F.log(_deduplicated_share(F.col("n_with_term"))), F.log("prior")
    )
    return (
        splittable_join(pairs, doc_frequencies, ["term"])
        .filter(has_min_contexts | (n_docs == F.col("n_with_term")))
        .select(
            "entity",
            "term",
            n_docs,
            n_contexts,
            (1 - undisclosed_share).alias("disclosure"),
        )
    )


def term_hash(term: str) -> int:
    """Return the case-insensitive, signed 64-bit hash of a term or generalisation."""
    return int.from_bytes(xxhash.xxh3_64_digest(term.lower().encode()), signed=True)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    replacement: str


class _TermIndex:
    """Dictionary-encoded index of the terms in a batch of texts.

    ``ladders`` holds the hierarchy of each distinct term (the term followed by its
    generalisations) as indices into ``hashes``.
    """

    def __init__(self, texts: pa.Array, policy: SanitisationPolicy):
        # Both normalisation steps preserve character offsets.
        self._plain = pc.utf8_lower(
            pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]", " ")
        )
        self.words = words = split_words(self._plain)
        has_broader = pc.is_in(
            words.distinct, pa.array(list(policy.broader), words.distinct.type)
        )
        generalisable_codes = pc.indices_nonzero(
            pc.or_(has_broader, pc.ascii_is_decimal(words.distinct))
        )
        generalisations = map(
            policy.generalisations, words.distinct.take(generalisable_codes).to_pylist()
        )
        self.above = dict(zip(generalisable_codes.to_pylist(), generalisations))

        n_levels = np.ones(len(words.distinct), np.int64)
        n_levels[list(self.above)] += np.fromiter(
            map(len, self.above.values()), np.int64
        )
        level_hashes = np.repeat(words.distinct_hashes.view(np.int64), n_levels)
        offsets = lengths_to_offsets(n_levels)
        for code, broader in self.above.items():
            level_hashes[offsets[code] + 1 : offsets[code + 1]] = list(
                map(term_hash, broader)
            )
        self.hashes, hash_indices = np.unique(level_hashes, return_inverse=True)
        self.ladders = pa.LargeListArray.from_arrays(offsets, hash_indices)
        self.lowest = hash_indices[offsets[:-1]]

    def of_text(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary code and span of each term in one text."""
        codes = self.words.codes[
            self.words.bounds[text_idx] : self.words.bounds[text_idx + 1]
        ]
        return codes, find_word_spans(self._plain[text_idx].as_py())

    def incidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, ``hashes`` index) pairs, including generalisations."""
        hierarchies = self.ladders.take(self.words.codes)
        text_indices = np.repeat(
            offsets_to_segment_ids(self.words.bounds), hierarchies.value_lengths()
        )
        pairs = np.sort(
            text_indices * len(self.hashes) + hierarchies.flatten().to_numpy()
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self.hashes))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _deduplicated_share(n_all: Column) -> Column:
    """Return a row's share of ``n_all`` documents, excluding its duplicates from both counts."""
    n_others = n_all - F.col("n_docs")
    return F.col("n_contexts").cast("double") / (F.col("n_contexts") + n_others).cast(
        "double"
    )


def _weight_contexts(contexts: DataFrame) -> DataFrame:
    """Return the distinct contexts, each with its count ``n_docs`` and weight ``n_contexts``.

    A context's duplicate count is the median size of its MinHash buckets, which also covers
    near-duplicates. Weights are decimals so that their sums do not depend on partitioning.
    """
    distinct = contexts.groupBy("context", "entity", "marks").agg(
        F.count("*").alias("n_docs")
    )
    minhashes = distinct.select("*", F.posexplode("marks").alias("slot", "mark")).drop(
        "marks"
    )
    bucket_keys = ["entity", "slot", "mark"]
    bucket_sizes = splittable_join(
        minhashes,
        minhashes.groupBy(bucket_keys).agg(F.sum("n_docs").alias("n")),
        bucket_keys,
    )
    n_copies = F.sort_array(F.collect_list("n"))[_N_MARKS // 2]
    weight = (F.col("n_docs") / n_copies).cast("decimal(28, 15)").alias("n_contexts")
    context_terms = contexts.select("context", "entity", "terms").dropDuplicates(
        ["context"]
    )
    return context_terms.join(
        bucket_sizes.groupBy("context", "n_docs").agg(weight), "context"
    )


def _with_revealing_terms(
    rows: DataFrame, terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Add a ``revealing`` column listing the ``terms`` that occur in each row's text."""
    rows = rows.withColumn("key", fingerprint("text"))
    candidates = _find_candidate_terms(rows.select("key", "text"), terms, policy)
    terms_by_key = splittable_join(candidates, terms, ["term"], "semi").groupBy("key")
    terms_by_key = as_table(
        terms_by_key.agg(F.collect_set("term").alias("revealing")), "own-terms"
    )
    return splittable_join(rows, hint_if_small(terms_by_key), ["key"], "left")


def _find_candidate_terms(
    texts: DataFrame, revealing: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``(key, term)`` for the terms of each text, excluding common terms known to be safe.

    A few common terms make up most of every text regardless of vocabulary size, so filtering them
    out greatly reduces the shuffle.
    """

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_list_terms, policy=policy), "key binary, term bigint"
        )

    sample = texts.sample(SAMPLED_TEXTS / max(texts.count(), SAMPLED_TEXTS), seed=0)
    common_terms = (
        explode_terms(sample)
        .groupBy("term")
        .count()
        .filter(F.col("count") > 1)
        .select("term")
    )
    safe_terms = as_table(common_terms.join(revealing, "term", "anti"), "safe-terms")
    return splittable_join(
        explode_terms(texts), hint_if_small(safe_terms), ["term"], "anti"
    )


def _extract_contexts(
    batches: Iterable[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and entity, with the context's terms and MinHash signature."""
    multipliers = (
        np.random.RandomState(0).randint(2**63, size=(_N_MARKS, 1), dtype=np.uint64) | 1
    )
    detect_mentions = policy.finder()
    for chunk in iter_chunks(batches):
        mentions = detect_mentions(chunk["text"])
        rows = []
        if not mentions:
            continue
        terms = _TermIndex(chunk["text"].take(list(mentions)), policy)
        for text_idx, text_mentions in enumerate(mentions.values()):
            for entity, codes in _iter_context_windows(
                text_mentions, *terms.of_text(text_idx), policy.reach
            ):
                hashes = terms.words.distinct_hashes[codes]
                signature = (
                    multipliers * combine_hashes([hashes[:-1], hashes[1:]])
                ).min(axis=1, initial=2**64 - 1)
                context_terms = terms.hashes[
                    np.unique(terms.ladders.take(codes).flatten())
                ]
                rows.append(
                    {
                        "entity": entity,
                        "terms": context_terms,
                        "marks": signature.view(np.int64),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows)


def _iter_context_windows(
    mentions: Sequence[Mention], codes: np.ndarray, spans: np.ndarray, reach: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each entity's hash and the term codes in and around its mentions, in text order."""
    starts, ends = np.ascontiguousarray(spans.T)
    windows_by_entity = defaultdict(list)
    for mention in mentions:
        window_start = max(ends.searchsorted(mention.start, "right") - reach, 0)
        window_end = min(starts.searchsorted(mention.end) + reach, len(codes))
        windows_by_entity[f"{mention.kind}:{mention.entity}"].append(
            np.arange(window_start, window_end)
        )
    for entity, windows in windows_by_entity.items():
        yield xxhash.xxh3_128_digest(entity.encode()), codes[
            np.unique(np.concatenate(windows))
        ]


def _count_terms(
    batches: Iterable[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each term within each chunk."""
    for chunk in iter_chunks(batches):
        terms = _TermIndex(chunk["text"], policy)
        yield pa.record_batch(
            {"term": terms.hashes, "n": np.bincount(terms.incidence()[1])}
        )


def _list_terms(
    batches: Iterable[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms = _TermIndex(chunk["text"], policy)
        text_indices, hash_indices = terms.incidence()
        yield pa.record_batch(
            {"key": chunk["key"].take(text_indices), "term": terms.hashes[hash_indices]}
        )


def _sanitise_batches(
    batches: Iterable[pa.RecordBatch],
    policy: SanitisationPolicy,
    shipped: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct(
        zip(_Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.string()])
    )
    detect_mentions = policy.finder()
    for chunk in iter_chunks(batches):
        revealing_hashes = (
            shipped.value if shipped else np.sort(chunk["revealing"].flatten())
        )
        texts, spans = chunk["text"], [[] for _ in range(len(chunk))]
        terms = _TermIndex(texts, policy)
        mentions = detect_mentions(texts)
        revealing_mask = revealing_hashes.searchsorted(
            terms.hashes
        ) < revealing_hashes.searchsorted(terms.hashes, "right")
        hits = np.flatnonzero(revealing_mask[terms.lowest][terms.words.codes])
        for text_idx, text_mentions in mentions.items():
            spans[text_idx] = [
                _Span(kind, *offsets, f"[{kind.upper()}]")
                for kind, *offsets, _ in text_mentions
            ]
        for text_idx in np.unique(terms.words.bounds.searchsorted(hits, "right") - 1):
            term_spans = _find_term_spans(
                terms, text_idx, revealing_mask, spans[text_idx]
            )
            spans[text_idx] = sorted(
                [*spans[text_idx], *term_spans], key=lambda span: span.start
            )
        redacted = [
            _replace_spans(texts[text_idx].as_py(), text_spans)
            for text_idx, text_spans in enumerate(spans)
            if text_spans
        ]
        changed_mask = pa.array(list(map(bool, spans)))
        texts = pc.replace_with_mask(
            texts, changed_mask, pa.array(redacted, texts.type)
        )
        spans = pa.array(spans, pa.list_(span_type))
        yield pa.record_batch({"row": chunk["row"], "text": texts, "spans": spans})


def _find_term_spans(
    terms: _TermIndex,
    text_idx: int,
    revealing_mask: np.ndarray,
    mentions: Sequence[_Span],
) -> Iterator[_Span]:
    """Yield a span for each revealing term in one text, unless its mentions fully cover it."""
    codes, spans = terms.of_text(text_idx)
    covered = np.zeros(spans[-1, 1], bool)
    for mention in mentions:
        covered[mention.start : mention.end] = True
    hits = revealing_mask[terms.lowest[codes]]
    for code, (start, end) in zip(codes[hits].tolist(), spans[hits].tolist()):
        if not covered[start:end].all():
            candidates = zip(
                terms.above.get(code, ()),
                revealing_mask[terms.ladders[code].as_py()][1:],
            )
            safe_term = next(
                (broader for broader, is_revealing in candidates if not is_revealing),
                None,
            )
            yield _Span(
                GENERALISED if safe_term else REMOVED,
                start,
                end,
                safe_term or "[REMOVED]",
            )


def _replace_spans(text: str, spans: Sequence[_Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
