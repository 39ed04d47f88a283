"""The toxicity machine on made-up sentences with made-up insults."""

import random
import re

import numpy as np

from tillflow.llm.toxicity import Landmarks, choose_landmarks, score_toxicity, subsequence_kernel, train_toxicity, words_of
from tillflow.llm.toxicity import _codes


def test_kernel_matches_its_definition():
    from itertools import combinations

    def plain(a, b):
        spans = lambda w: [("".join(w[i] for i in at), at[-1] - at[0] + 1) for at in combinations(range(len(w)), 3)]
        return sum(0.6 ** (m + n) for x, m in spans(a) for y, n in spans(b) if x == y)

    for a, b in (("idiot", "idi*ot"), ("banana", "bandana"), ("ab", "abc"), ("abcabc", "abcabc")):
        assert np.isclose(subsequence_kernel(_codes([a], 8), _codes([b], 9))[0], plain(a, b))


def test_no_similar_word_is_ruled_out():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcde") for _ in range(rng.randrange(3, 10))) for _ in range(300)]
    landmarks = Landmarks(["abcde", "decade", "cab"])
    found = landmarks.features(words)
    for k, landmark in enumerate(landmarks.words):
        for word, value in zip(words, found[:, k]):
            a, b = _codes([word], 12), _codes([landmark], 12)
            exact = subsequence_kernel(a, b)[0] / np.sqrt(subsequence_kernel(a, a)[0] * subsequence_kernel(b, b)[0])
            assert np.isclose(value, exact if exact >= 0.5 else 0, atol=1e-4) or abs(exact - 0.5) < 1e-4


def test_spaced_out_letters_make_a_word():
    assert "grobnik" in words_of("you g r o b n i k there") and "grobnik" not in words_of("a grob nik")


def made_up(n):
    """Sentences of invented words; every fifth holds invented insults."""
    rng = random.Random(8)
    syllables = ["ta", "ri", "mo", "len", "su", "pa", "ke", "vi", "dor", "na"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(syllables) for _ in range(3)) for _ in range(30)]
        if toxic := i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["grobnik", "schwumpf"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_long_insults_become_landmarks(spark):
    long, longer = "grobnikschwumpfel", "schwumpfelgrobnikvadutzijqx"  # made up for the test
    rows = [(f"you {long} there", 1), (f"what a {longer}!", 1)] * 2 + [("you there", 0), ("what a day", 0)] * 2
    words = choose_landmarks(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(words) == {long, longer[:24]}
    similar = Landmarks(list(words)).features([f"a {long}", f"a {longer}", "a day"])
    assert np.allclose(similar.max(axis=1), [1, 1, 0], atol=1e-4)


def test_held_out_accuracy_and_disguised_insults(spark):
    rows = made_up(600)
    disguised = [(1000 + i, re.sub("(grob|schw)", r"\1*", t).replace("grob*nik", "gro*bnik"), None) for i, t, toxic in rows[:100] if toxic]
    odd = [(2000, None, None), (2001, "", None), (2002, "x" * 50_000, 1)]
    table = spark.createDataFrame(rows + disguised + odd, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(table.drop("toxic"), "doc_id", "text", table.select("doc_id", "toxic"), "toxic").collect()}
    assert len(scored) == table.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored.values())
    held_out = [i for i, _, _ in rows if scored[i].held_out]
    assert 80 < len(held_out) < 160
    assert np.mean([scored[i].predicted == (i % 5 == 0) for i in held_out]) > 0.97
    assert np.mean([scored[i].predicted for i, _, _ in disguised]) > 0.8
    assert scored[2000].predicted == scored[2001].predicted == 0


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert train_toxicity(texts, "doc_id", "text", labels, "toxic").words == ()
    assert score_toxicity(texts, "doc_id", "text", labels.limit(0), "toxic").first().predicted == 0


def test_known_words_count_after_the_memory_was_emptied(monkeypatch):
    monkeypatch.setattr("tillflow.llm.toxicity.MEMO_CHARACTERS", 100)
    landmarks = Landmarks(["abcdef"])
    # The second text makes the words held too many, the third has a known word and a new one.
    found = [landmarks.features([text])[0, 0] for text in ("abcdef", "one two three four", "abcdef five")]
    assert found == [1, 0, 1] and landmarks.held <= 100
