"""The network learns from every training document."""

import numpy as np

from rollcall.llm import language_model


def test_a_single_training_document_is_learned(spark):
    text = "one two three four " * 4000
    docs = spark.createDataFrame([(i, text, i == 1) for i in (1, 2)], "doc_id long, text string, training boolean")
    for r in language_model.scored(docs).collect():
        assert r.score > r.base_score / 2  # word frequencies alone don't tell which word follows


def test_gradients_of_the_output_layer():
    """Slopes of the factored softmax against differences of its log probability."""
    r = np.random.default_rng(2)
    vocab = language_model.vocabulary([(b"w%d" % i, 1000 // (i + 1)) for i in range(150)], 9000)
    weights = {k: v.astype(np.float64) + r.normal(0, 0.1, v.shape) for k, v in language_model.initial(vocab).items()}
    h, target = r.normal(0, 1, (40, language_model.HIDDEN)), r.integers(0, 151, 40)
    slope = {k: np.zeros_like(v) for k, v in weights.items()}
    _, back = language_model._predict(h, target, vocab, weights, slope)

    def loss():
        return -language_model._predict(h, target, vocab, weights)[0].sum()

    for values, found in ((weights["classes"], slope["classes"]), (weights["words"], slope["words"]), (h, back)):
        for _ in range(12):
            at = tuple(r.integers(0, n) for n in values.shape)
            kept = values[at]
            values[at] = kept + 1e-5
            above = loss()
            values[at] = kept - 1e-5
            below = loss()
            values[at] = kept
            assert np.isclose((above - below) / 2e-5, found[at], atol=1e-4)


def test_one_training_step_follows_the_slope():
    """A small step lowers the loss, whichever weights take it."""
    r = np.random.default_rng(3)
    vocab = language_model.vocabulary([(b"a", 50), (b"b", 40), (language_model.END, 9)], 100)
    start = language_model.initial(vocab)
    start["classes"] += r.normal(0, 0.5, start["classes"].shape).astype(np.float32)  # else the state doesn't count yet
    text = r.integers(0, 3, 31)
    after = language_model.fit(text, vocab, start, rate=1e-3)

    def loss(weights):
        return -language_model.log_likelihood([text], vocab, weights)[0]

    for name in ("embed", "gates", "state", "classes"):
        moved = start | {name: after[name]}
        assert loss(moved) < loss(start)
