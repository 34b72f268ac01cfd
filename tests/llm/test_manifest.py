"""The manifest against one built with plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from tablewright.llm.manifest import prove


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(nodes, at):
    """The root of a list of hashes, and those beside the way of number ``at``."""
    beside = []
    while len(nodes) > 1:
        run = nodes[at // 8 * 8 :][:8]
        beside += run[: at % 8] + run[at % 8 + 1 :]
        nodes = [digest("".join(nodes[n : n + 8])) for n in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], beside


def expected(rows, received):
    none_first = lambda value: (value is not None, value if value is not None else 0)
    groups = {}
    for row, new in zip(rows, received, strict=True):
        groups.setdefault(row[2], []).append((none_first(row[0]), leaf_of(row), leaf_of(new), row[0]))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for members in groups.values():
        members.sort(key=lambda m: m[:2])
    subroots = [fold([m[1] for m in groups[name]], 0)[0] for name in names]
    found = []
    for number, name in enumerate(names):
        leaves = [m[1] for m in groups[name]]
        for at, (_, leaf, new, key) in enumerate(groups[name]):
            subroot, beside = fold(leaves, at)
            root, above = fold(subroots, number)
            changed = fold([*leaves[:at], new, *leaves[at + 1 :]], at)[0]
            folded = fold([*subroots[:number], changed, *subroots[number + 1 :]], number)[0]
            found.append((key, leaf, subroot, root, digest("".join(beside + above)), folded, folded == root))
    return sorted(found, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, `a.b` string"


def check(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    lower = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    received = [(*r[:4], r[4].lower() if r[4] and r[0] is not None and r[0] % 3 == 0 else r[4]) for r in rows]
    got = sorted((tuple(r) for r in prove(docs, received={"text": lower}).collect()), key=str)
    assert got == expected(rows, received)


def test_trees_of_many_sizes_with_odd_rows(spark):
    sizes = {"a": 1, "b": 7, "c": 8, "d": 9, "e": 65, "é": 2, "": 3, None: 5, "f": 1, "g": 130}
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += 1
            rows.append((number * 7 % 1009, f"s{number % 3}", lang, number, f"Text {number} É 日本" if number % 5 else None))
    rows += [rows[3], rows[3], (None, None, None, None, None), (None, None, "a", None, ""), (5000, "s", "b", 0, "Long " * 50_000)]
    check(spark, rows)


def test_a_single_group_and_a_single_row(spark):
    check(spark, [(n, "s", "en", 1, f"T{n}") for n in range(20)])
    check(spark, [(3, "s", "en", 1, "Alone")])


def test_no_rows(spark):
    check(spark, [])
