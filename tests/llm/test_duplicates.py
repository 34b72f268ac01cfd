"""Near duplicates and repeated lines against brute force over all pairs."""

import math
import random

import numpy as np
import xxhash

from tablewright.llm.components import components
from tablewright.llm.line_dedup import near_lines, repeated_lines, without_repeated_lines
from tablewright.llm.simhash import fingerprint_links, keep_one_of_each, near_duplicates, variant_groups
from tests.llm.conftest import prose


def plain_simhash(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    while True:
        new = {a: min(label[b] for b in nodes if a == b or linked(a, b)) for a in nodes}
        if new == label:
            return label
        label = new


def test_near_duplicates_of_odd_documents(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    prints = {(r.doc_id, r.text): plain_simhash(r.text) for r in rows}
    found = near_duplicates(odd_docs).collect()
    assert sorted(r.fingerprint for r in found) == sorted(f"{plain_simhash(r.text):016x}" for r in rows)
    roots = smallest_reachable(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 4)
    low = {}
    for (doc_id, _), print_ in prints.items():
        if doc_id is not None:
            low[roots[print_]] = min(doc_id, low.get(roots[print_], doc_id))
    for r in found:
        assert r.component_id == low.get(roots[int(r.fingerprint, 16)])
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {0, 3, 4} <= {r.doc_id for r in kept.collect()} and not {1, 2, 6} & {r.doc_id for r in kept.collect()}
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_all_fingerprints_within_reach_are_connected(spark):
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    prints = {c ^ sum({1 << random.randrange(64) for _ in range(random.randrange(8))}) for c in centres for _ in range(12)}
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = fingerprint_links(spark.createDataFrame(signed, "p long"), "p", 4)
    roots = {r.node & (1 << 64) - 1: r.root for r in components(links, "a", "b").collect()}
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    for a in prints:
        for b in prints:
            assert (expected[a] == expected[b]) == (a == b or (a in roots and roots[a] == roots.get(b)))


def test_crowded_fingerprints_are_split_without_losing_links(spark):
    random.seed(6)
    near = lambda p, most: p ^ sum({1 << random.randrange(64) for _ in range(random.randrange(most))})
    centres = [random.getrandbits(64) | 1 << 63, random.getrandbits(63)]
    prints = sorted({near(c, 8) for c in centres for _ in range(50)})
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long").cache()
    most, variants = 5000, {}
    for r in variant_groups(table, 2, most).collect():
        rest = 64 - r.lead_bits
        spent = ((r.print & (1 << 64) - 1) >> rest ^ r.lead & (1 << 64) - 1).bit_count()
        key = r.lead_bits, r.lead
        variants[key] = variants.get(key, 0) + sum(math.comb(rest, n) for n in range(3 - spent))
    assert max(variants.values()) <= most and sum(variants.values()) == 2081 * len(prints)
    roots = {r.node & (1 << 64) - 1: r.root for r in components(fingerprint_links(table, "print", 4, most), "a", "b").collect()}
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    for a in prints:
        for b in prints:
            assert (expected[a] == expected[b]) == (a == b or (a in roots and roots[a] == roots.get(b)))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (None, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "x long, y long"), "x", "y").collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_lines_equal_all_pairs(spark):
    random.seed(5)
    base = ["".join(random.choice("abc é") for _ in range(n)) for n in (20, 21, 25, 32, 41)]
    lines = set(base)
    for line in base:
        for _ in range(14):
            chars = list(line)
            for _ in range(random.randrange(1, 4)):
                at = random.randrange(len(chars))
                chars[at : at + random.randrange(2)] = random.choice(["", "x", "yz"])
            lines.add("".join(chars))
    lines = sorted(line for line in lines if len(line) >= 20)
    rows = [(i, (i, line)) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "id long, first struct<place: long, line: string>")
    for edits in (1, 2):
        expected = {(j, i) for i, a in enumerate(lines) for j, b in enumerate(lines) if i < j and edit_distance(a, b) <= edits}
        assert {(r.a, r.b) for r in near_lines(table, edits).collect()} == expected


def test_repeated_lines_of_odd_documents(spark, odd_docs):
    found = repeated_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "repeated_"] and found.count() == odd_docs.count()
    by_id = {r.doc_id: r.repeated_ for r in found.where("doc_id is not null").collect()}
    assert by_id[0] == by_id[1] == by_id[2] == by_id[5] == [] and by_id[6] == [0]
    assert repeated_lines(odd_docs.limit(0)).count() == 0


def test_repeated_lines_go_from_every_document(spark):
    shared = "This made-up footer stands in many documents."
    rows = [(i, f"{prose(i)}\n{shared}\n{prose(i + 50)}", 0) for i in range(5)]
    rows += [(8, f"{prose(1)}\n{shared}\nnew", 0), (9, f"{prose(1)}\n\n{shared}", 0), (10, "", 0), (11, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    cleaned = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert cleaned[0].text == rows[0][1]
    assert cleaned[3].text == f"{prose(3)}\n{prose(53)}" and cleaned[3].n_chars == len(cleaned[3].text)
    assert cleaned[8].text == "new" and cleaned[8].n_chars == 3
    assert 9 not in cleaned and cleaned[10].text == "" and cleaned[11].text is None


def test_one_of_each_group_of_copies_with_a_shared_footer_is_left(spark):
    footer = "This made-up footer stands in many documents, and it is long enough to change their fingerprints."
    texts = [f"{prose(i, 30)}\n{footer}" for i in range(6)]
    docs = spark.createDataFrame([(i, texts[i % 6]) for i in range(18)], "doc_id long, text string")
    left = keep_one_of_each(without_repeated_lines(docs))
    assert {r.doc_id: r.text for r in left.collect()} == {i: texts[i] if i == 0 else prose(i, 30) for i in range(6)}
