import random
from collections import Counter

import numpy as np
import pytest

from lossledger.llm.byte_cnn import STRIDE, ByteCNN, Windows
from lossledger.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from tests.comparing import collect_multiset, get_query_plan, collect_tuples
from tests.llm.corpus import CLASHING_COLUMNS, create_docs_df, add_clashing_columns

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "up": ["abc", "def", "ad"],
    "down": ["cba", "fed", "da"],
    "far": ["жи", "лю", "字"],
}


def generate_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    languages = ["up"] * 900 + ["down"] * 60 + ["far"] * 40
    rows = [
        (i, generate_text(rng, lang, rng.randint(5, 200)), lang)
        for i, lang in enumerate(languages)
    ]
    return [*rows, rows[0], (None, None, "up"), (1, "123", "digits"), (2, "abc", None)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(
        add_clashing_columns(create_docs_df(spark, labelled, "lang")), max_rows=90
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    labels = rng.choices(list(SYLLABLES), k=300)
    rows = [
        (i, generate_text(rng, lang, rng.randint(2, 80)).title())
        for i, lang in enumerate(labels)
    ]
    predicted = collect_tuples(identify_languages(create_docs_df(spark, rows), model))
    assert model.languages == ("down", "far", "up")
    assert sum(labels[i] == lang for i, lang, _ in predicted) >= 297
    assert all(1 / 3 <= score <= 1 for *_, score in predicted)


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    rng = random.Random(3)
    mixed_text = (
        generate_text(rng, "up", 50_000) + " " + generate_text(rng, "down", 150_000)
    )
    rows = list(enumerate([mixed_text, None, "", "12 + 3 \U0001f600"]))
    assert sorted(
        collect_tuples(identify_languages(create_docs_df(spark, rows), model))
    ) == [
        (0, "down", pytest.approx(0.75, abs=0.02)),
        *((i, "und", 0) for i in (1, 2, 3)),
    ]


def test_filter_runs_inference_once_and_preserves_matching_rows(spark, model):
    rng = random.Random(4)
    matching_rows = [
        (None, generate_text(rng, "up", 30)),
        *[(1, generate_text(rng, "far", 30))] * 2,
    ]
    docs = add_clashing_columns(
        create_docs_df(
            spark,
            [*matching_rows, (2, generate_text(rng, "down", 30)), (3, None), (4, "42")],
        )
    )
    filtered_df = keep_languages(docs, model, ["up", "far"])
    assert get_query_plan(filtered_df, "simple").count("ArrowEvalPython") == 1
    assert collect_multiset(filtered_df) == Counter(
        (*row, *CLASHING_COLUMNS) for row in matching_rows
    )


def test_training_is_independent_of_row_order(spark, labelled, model):
    retrained_model = train_language_model(
        create_docs_df(spark, labelled[::-1], "lang"), max_rows=90
    )
    assert np.array_equal(retrained_model.network.weights, model.network.weights)


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = create_docs_df(spark, [(1, "abc", None), (2, "123", None)], "lang")
    model = train_language_model(docs)
    assert sorted(collect_tuples(identify_languages(docs, model))) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_tuples(keep_languages(docs, model)) == [(1, "abc", None)]


def test_windows_cover_every_byte_once():
    texts = [bytes(range(1, 256)) * 3, b"", b"x" * STRIDE, b"y"]
    windows = Windows.of(texts)
    reconstructed = [b""] * len(texts)
    for data, text_index, length in zip(windows.data, windows.owners, windows.lengths):
        reconstructed[text_index] += data[:length].tobytes()
    assert reconstructed == texts


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    initial_network = ByteCNN.untrained(3, rng)
    *filters, weights, biases = (
        param.astype(float) for param in initial_network.parameters
    )
    network = ByteCNN(tuple(filters), weights, biases)
    texts = [rng.bytes(100) for _ in range(4)]
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.classify(texts)[range(4), labels]).mean()

    gradients = network.gradients(Windows.of(texts).data, labels)
    for param, gradient in zip(network.parameters, gradients):
        step = 1e-8 * rng.standard_normal(param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
