"""Spelling variants against a comparison of all pairs."""

import random

from tablewright.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:at] + b[at + 1 :] for at in range(len(b)))


def made_up(seed, count, letters="abé"):
    """Random words of 1 to 12 letters, many of them an edit apart, each with a count."""
    draw = random.Random(seed)
    words = {}
    for _ in range(count):
        word = "".join(draw.choices(letters, k=draw.randint(1, 12)))
        for _ in range(draw.randint(1, 3)):
            words[word] = draw.choice([1, 2, 20, 21, 200, 3000, 40_000])
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "x", "é", word[at] * 2]) + word[at + 1 :] or "a"
    return words


def expected(words, ratio=10):
    found = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word) and max(len(w), len(word)) > 2]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best is not None and words[best] >= ratio * n else None
        found[word] = [word, form, None, n, len(near), words[form] if form else None]
    for row in found.values():
        root = row[0]
        while found[root][1]:
            root = found[root][1]
        row[2] = root
    return sorted(map(tuple, found.values()))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    words = {w: n for w, n in made_up(5, 500).items() if len(w) > 2}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, got.collect()))
    assert rows == expected(words)
    assert any(r[1] and r[1] != r[2] for r in rows), "no form has a form of its own"


def test_near_words_come_both_ways(spark):
    df = spark.createDataFrame([("banana", 1), ("bananas", 2), ("anana", 3), ("bandana", 4), ("x", 5)], "word string, n long")
    got = {(r.word, r.near) for r in near_words(df).collect()}
    assert got == {(a, b) for a in ("bananas", "anana", "bandana") for b in ("banana",)} | {
        ("banana", b) for b in ("bananas", "anana", "bandana")
    }


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "  ", "Élan-ÉLAN élan", "Letters, letters; LETTERS9letters", "only one", "filler " * 30_000 + "elephant Elephant"]
    docs = spark.createDataFrame([(i, t, 1, "w") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string")
    got = {r.word: r.n for r in count_words(docs).collect()}
    assert got == {"letters": 4, "elephant": 2}
    got = {r.word: r.n for r in count_words(docs, least_chars=4, least_count=1).collect()}
    assert got == {"letters": 4, "elephant": 2, "filler": 30_000, "only": 1, "Élan": 2, "élan": 1}


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).collect() == []
    assert spelling_variants(spark.createDataFrame([(None, 3), ("alone", 1)], "word string, n long")).collect() == [
        ("alone", None, "alone", 1, 0, None)
    ]
