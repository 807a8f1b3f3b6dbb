"""Labels of words are the best path, also for texts that two languages share evenly."""

import numpy as np

from rollcall.llm import language_id


def test_two_halves_that_each_favour_a_language_by_less_than_the_penalty():
    # features 0 and 1 stand for words of the first and the second half; the third language is the best for both together
    weight = np.array([[0, -40, -15], [-40, 0, -15]], np.float32)
    model = language_id.Model(["aa", "bb", "cc"], weight, np.ones((len(language_id.SCRIPTS), 3), bool))
    words = language_id.Words(feature=np.array([0, 1]), start=np.array([0, 1]), script=np.array([0, 0]), bounds=np.array([0, 2]))
    assert language_id.label_words(words, model, 20.0).tolist() == [0, 1]
