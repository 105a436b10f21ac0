"""Test per-word encoding against the underlying tokenizer libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.llm import vocabularies
from cutover.llm.words import split_words, find_word_spans
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["the", "The", "'s", " ", "\n", "\x0b", "\xa0", "́", "Σ", "在", ".", "1"]
)
TEXTS = st.lists(
    st.none() | st.text() | st.lists(TEXT_FRAGMENTS).map("".join),
    min_size=1,
    max_size=5,
)
REFERENCE_ENCODERS = {
    "word_bpe_49k.json": lambda tokenizer, text: (
        tokenizer.encode(text.replace("\n", " "), add_special_tokens=False).ids
    ),
    "piece_bpe_32k.model": lambda tokenizer, text: sum(
        map(tokenizer.encode, words_of(text)), []
    ),
    "byte_bpe_multi_50k.tiktoken": lambda tokenizer, text: (
        sum((tokenizer.encode_ordinary(" " + word) for word in words_of(text)), [])
    ),
}


@pytest.mark.parametrize("file", REFERENCE_ENCODERS)
def test_token_ids_are_independent_of_cache_state(spark, file):
    vocabulary = vocabularies.load(spark, file, max_words=12)

    @settings(max_examples=200, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        token_ids, offsets = vocabulary.encode(
            split_words(pa.array(texts, pa.string()))
        )
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert token_ids[start:end].tolist() == REFERENCE_ENCODERS[file](
                vocabulary.tokenizer, text or ""
            )

    assert_matches_reference()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_spans_match_reference(texts):
    words = split_words(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert words.distinct.take(words.codes[start:end]).to_pylist() == words_of(text)
        assert [text[a:b] for a, b in find_word_spans(text or "")] == words_of(text)
