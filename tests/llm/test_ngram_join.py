"""Document links against a comparison of all pairs."""

import random

import pytest

from tablewright.llm import components, ngram_join
from tablewright.llm.ngram_join import similar_documents


def made_up_texts(seed):
    """Random texts, some of them copies of others with a few words changed."""
    draw = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(400)]
    passage = draw.choices(vocabulary, k=30)
    texts = []
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([1, 3, 4, 5, 12, 60, 120, 200]))
        texts.append(" ".join(words + passage * draw.randint(0, 1)))
        for _ in range(draw.randint(0, 9)):
            changed = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 25)):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            texts.append(" ".join(changed))
            words = draw.choice([words, changed])
    return texts + [None, "", " \t\n", texts[0], texts[0].upper(), "İ é", "same words " * 40_000, "same words " * 30]


def sets_of(text, words):
    parts = (text or "").encode().lower().split()
    return {tuple(parts[at : at + words]) for at in range(max(1, len(parts) - words + 1))} if parts else set()


def expected(rows, words, percent):
    sets = [sets_of(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            lowest[g] = min(doc_id, lowest.get(g, doc_id))
    return sorted(((d, len(s), lowest.get(g)) for (d, _), s, g in zip(rows, sets, group, strict=True)), key=str)


@pytest.mark.parametrize("seed, words, percent, block, links", [(1, 4, 85, 2000, 10**6), (2, 5, 80, 3, 10**6), (3, 2, 50, 5, 0)])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, words, percent, block, links):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(components, "LINKS_IN_ONE_TASK", links)
    rows = [(n * 37 % 1009, text) for n, text in enumerate(made_up_texts(seed))]
    rows += [(None, rows[4][1]), rows[7], rows[7], (None, None)]
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "doc_id long, text string, `key` int, row int, `a.b` int")
    got = similar_documents(docs, words, percent)
    assert got.columns == ["doc_id", "n_ngrams", "component_id"]
    want = expected(rows, words, percent)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert sum(d != c for d, _, c in want) > 20


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
