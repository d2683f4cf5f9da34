"""Spelling variants against a comparison of all words with all. All words are made up for the test."""

from __future__ import annotations

import random

from tripspark.llm.spelling import near_words, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def plain(words: list[str | None]) -> dict:
    counts = {w: words.count(w) for w in {*words} - {None} if len(w) >= 6 and words.count(w) >= 5}
    around = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(around[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}


def variants(spark, words):
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df).collect()}


def test_equals_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    stems = ["".join(draw.choices("abcdeé", k=draw.randint(6, 9))) for _ in range(25)]
    words: list[str | None] = [None, "short", ""]
    for stem in stems:
        words += [stem] * 130
        for word, times in ((stem, 25), (stem, 25), (stem, 5), (stem, 4)):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "x", "ç", word[at] * 2]) + word[at + 1 :]
            words += [word] * times
            at = draw.randrange(len(word))
            words += [word[:at] + "y" + word[at:]] * 5
    assert variants(spark, words) == plain(words)


def test_forms_are_followed_to_the_last(spark):
    chain = ["letter" + "s" * i for i in range(4)]
    words = [w for i, w in enumerate(chain) for _ in range(5 ** (i + 1))]
    found = variants(spark, words)
    assert [found[w][:2] for w in chain] == [(chain[1], chain[3]), (chain[2], chain[3]), (chain[3], chain[3]), (None, chain[3])]


def test_ties_take_the_first_word_and_no_words_give_nothing(spark):
    words = ["abcdez"] * 25 + ["abcdey"] * 25 + ["abcdex"] * 5
    assert variants(spark, words)["abcdex"] == ("abcdey", "abcdey", 5, 2, 25)
    assert variants(spark, []) == {}


def test_signatures_are_never_broadcast(spark, tmp_path):
    spark.createDataFrame([("letter", 5), ("letters", 5)], "word string, n long").write.parquet(str(tmp_path / "words"))
    near = near_words(spark.read.parquet(str(tmp_path / "words")))
    assert near.count() == 2
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()
