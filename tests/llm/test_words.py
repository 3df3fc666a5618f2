import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lossledger.llm.words import Words, ngram_hashes, slice_text_batches

TEXTS = st.lists(st.text("ab\x00é \t\n", max_size=60).map(str.encode), max_size=5)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [b"a" * n + b"b" + b"a" * (40 - n) for n in range(41)]
    assert len(set(Words.of(words).hashes)) == 41


def test_ngram_hashes_depend_on_word_order():
    hashes = ngram_hashes(Words.of([b"a b a b"]).hashes, 2)
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(ngram_hashes(Words.of([b"a b"]).hashes, 5)) == 0


def test_slices_batches_by_byte_size_and_preserves_all_rows():
    texts = ["abc", None, "d" * 50, "", "ef", "gh"]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist()
        for part in slice_text_batches([batch, batch.slice(0, 0)], 10)
    ]
    assert slices == [texts[:3], texts[3:]]
