import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.words import hash_tokens, hash_words, word_spans
from tests.llm.corpus import plain_words

TEXTS = st.lists(st.text("aaaaAbÉé9 \t\n\x00,—文\U0001f600", max_size=60), max_size=8)


def assert_word_hashes_one_to_one(hashed, words_by_text):
    assert hashed.counts.tolist() == list(map(len, words_by_text))
    words = [word for words in words_by_text for word in words]
    hashes = hashed.values.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_ignore_case_and_punctuation_and_spans_match_offsets(texts):
    text_array = pa.array(texts, pa.string())
    assert_word_hashes_one_to_one(hash_words(text_array), list(map(plain_words, texts)))
    token_matches = [
        match for text in texts for match in re.finditer(r"[^ \t\n]+", text)
    ]
    spans = word_spans(text_array)
    assert spans.values.tolist() == [
        list(match.span()) for match in token_matches if plain_words(match[0])
    ]
    assert spans.counts.tolist() == [len(plain_words(text)) for text in texts]


def test_token_hash_depends_on_every_byte_and_its_position():
    tokens = [
        padding * prefix_len + marker + padding * suffix_len
        for padding in (b"a", b"\0")
        for marker in (b"", b"b", b"\x01", b"\x80")
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert_word_hashes_one_to_one(
        hash_tokens(tokens), [token.split() for token in tokens]
    )
