"""Sharding, mixing, licences, vector search and version fingerprints."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tablewright.llm import topk
from tablewright.llm.licences import scan_licences
from tablewright.llm.mixing import mix_sources, mixed
from tablewright.llm.paragraph_sketch import beside_next, compare_versions, likeness
from tablewright.llm.sharding import Ranges, shard_documents, shard_keys
from tablewright.llm.topk import nearest
from tablewright.session import new_storage_root
from tests.llm.conftest import prose


def test_shard_capacity_is_the_smallest_possible(spark):
    random.seed(2)
    sizes = {random.getrandbits(64) - (1 << 63): random.choice([5, 9, 40, 300]) for _ in range(500)}
    ordered = [size for _, size in sorted(sizes.items())]
    groups = spark.createDataFrame(list(sizes.items()), "key long, size long")
    keys = shard_keys(groups, 7)
    loads = Counter()
    for key, size in sizes.items():
        loads[sum(key > cut for cut in keys)] += size

    def fits(capacity):
        shards, load = 1, 0
        for size in ordered:
            if size > capacity:
                return False
            shards, load = (shards, load + size) if load + size <= capacity else (shards + 1, size)
        return shards <= 7

    assert len(loads) == 7 and max(loads.values()) == next(c for c in range(sum(ordered)) if fits(c))
    assert Ranges([(1, 4, 1), (2, 6, 1)]).capacity(0, 1) == 10


def test_shards_of_odd_documents(odd_docs):
    rows = shard_documents(odd_docs, 4).collect()
    assert len(rows) == odd_docs.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.doc_id in (5, 6)}) == 1
    assert {r["size"] for r in rows if r.doc_id in (0, 1)} == {8}
    assert shard_documents(odd_docs.limit(0), 4).count() == 0


def test_mix_meets_every_target(spark, odd_docs):
    rows = [(i, prose(i, 5 + i % 40), "abcde"[min(4, i % 13)]) for i in range(600)] + [(600, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).select("source", "mix.*").collect()
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"] and r.source_size == sum(len(t.split()) for _, t, s in rows if s == r.source)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert all(0 <= target[s] - taken[s] < 1 + 1e-6 for s in size)
    weights = dict(zip(["a", "b", "c", "d", "e", None], [1, 2, 3, 1, 2, 3], strict=True))
    free = {target[s] / weights[s] for s in size if target[s] < 3 * size[s]}
    assert max(free) - min(free) < 1e-6 and all(3 * size[s] <= max(free) * weights[s] for s in size if target[s] == 3 * size[s])

    copies = mixed(docs)
    assert copies.columns == docs.columns
    words = Counter()
    for r in copies.collect():
        words[r.source] += len(r.text.split())
        assert rows[r.doc_id][1].startswith(r.text)
    assert words == +taken
    assert mix_sources(odd_docs).count() == odd_docs.count() and mixed(odd_docs).columns == odd_docs.columns
    assert mix_sources(odd_docs.limit(0)).count() == 0


def test_licences_by_rule(spark, odd_docs):
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
        "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
        "list of conditions and the following disclaimer."
    )
    binary = (
        "\n\nRedistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    )
    texts = ["x\nReleased under the MIT License.\ny", "Licensed under CC BY-NC 4.0.", bsd, bsd + binary, binary + "\n\n" + bsd]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert found == {0: ["MIT"], 1: ["CC-BY-NC-4.0"], 2: [], 3: ["BSD-2-Clause"], 4: []}
    assert all(r.licences == [] for r in scan_licences(odd_docs).collect())


def test_licences_in_wrapped_text_and_on_single_lines(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
        "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
        "permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above "
        "copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n"
    )
    docs = spark.createDataFrame([(0, mit + "\nPictures\nLicensed under CC BY 4.0\nText")], "doc_id long, text string")
    (found,) = scan_licences(docs).collect()
    assert found.licences == ["MIT", "CC-BY-4.0"] and found.sentences == ["mit-grant", "mit-keep", "cc-by4-notice"]


def test_common_licence_notices(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:\n * Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer.\n * Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
        " * Neither the name of Google Inc. nor the names of its\ncontributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."
    )
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        "This project is released under the MIT License.": ["MIT"],
        "It is not licensed under the MIT License.": [],
        "// SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "License: ISC": ["ISC"],
        bsd: ["BSD-3-Clause"],
        gnu.format("General Public License", "2"): ["GPL-2.0-or-later"],
        gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("Affero General Public License", "3"): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "Distributed under the terms of the Apache License 2.0": ["Apache-2.0"],
    }
    docs = spark.createDataFrame([(text,) for text in expected], "doc_id string").selectExpr("doc_id", "doc_id as text")
    assert {r.doc_id: r.licences for r in scan_licences(docs).collect()} == expected


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 16)).astype("float32") / 4
    vectors[100:130] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [float("inf")] * 16), (None, [0.5] * 16)]
    table = spark.createDataFrame(rows + bad + rows[:1], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(256 * vectors.astype("float64")).astype("int64")
    assert sorted(found) == list(range(0, 700, 50))
    for query, best in found.items():
        scores = whole @ whole[query]
        expected = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert best == [(i, scores[i]) for i in expected]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_over_many_blocks_and_numbers(spark, monkeypatch):
    for name, value in {"SMALL_BLOCK": 300, "QUERY_BLOCK": 20, "BATCH": 7}.items():
        monkeypatch.setattr(topk, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 12)) / 3
    for scale in (256, 1 << 28):  # sums of the greater numbers are not exact as doubles
        vectors = centres[rng.integers(8, size=900)] + rng.normal(size=(900, 12)) / 50
        vectors[200:260] = vectors[0]
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        whole = np.floor(scale * vectors).astype("int64")
        found = [tuple(r) for r in nearest(table, table.where("vec_id % 20 = 0"), 5, scale).orderBy("query_id", "rank").collect()]
        expected = []
        for query in range(0, 900, 20):
            scores = whole @ whole[query]
            best = sorted((i for i in range(900) if i != query), key=lambda i: (-scores[i], i))[:5]
            expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
        assert found == expected


def test_index_of_many_segments_equals_brute_force(monkeypatch):
    monkeypatch.setattr(topk, "SEGMENT", 16)
    rng = np.random.default_rng(4)
    for kind in ("float64", "int64"):
        vectors = rng.integers(-3, 4, size=(500, 6)).astype(kind)  # many ties
        ids = rng.permutation(500) * 3
        asks, found, scores = topk.ImpactIndex(ids, vectors).best(ids[:90], vectors[:90], 5)
        for query in range(90):
            all_scores = vectors @ vectors[query]
            best = sorted((-s, i) for i, s in zip(ids, all_scores, strict=True) if i != ids[query])[:5]
            assert [(-s, i) for i, s in zip(found[asks == query], scores[asks == query], strict=True)] == best


def test_similar_queries_pass_over_most_segments():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * np.repeat(np.eye(32), 512, axis=0) + rng.normal(size=(32 * 512, 32)))
    index = topk.ImpactIndex(np.arange(len(vectors)), vectors)
    visited = []
    index.segments = type("Seen", (list,), {"__getitem__": lambda self, at: visited.append(at) or list.__getitem__(self, at)})(index.segments)
    index.best(np.arange(100), vectors[:100], 5)
    assert len(set(visited)) == 1


def test_likeness_equals_set_comparison(spark):
    random.seed(4)
    pairs = []
    for n, differing in enumerate([0, 1, 3, 9, 40, 300]):
        shared = [random.getrandbits(63) for _ in range(50)]
        pairs.append((n, shared + [random.getrandbits(63) for _ in range(differing)], shared[::-1]))
    pairs.append((99, [], []))
    found = {r.pair: r.likeness for r in likeness(spark.createDataFrame(pairs, "pair long, left array<long>, right array<long>")).collect()}
    for pair, left, right in pairs:
        expected = len({*left} & {*right}) / len({*left} | {*right}) if left else 1.0
        assert abs(found[pair] - expected) < 1e-9


def test_versions_of_documents(spark, odd_docs):
    import hashlib

    texts = {i: "\n".join(prose(i * 10 + k, 12) for k in range(12)) for i in range(6)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in compare_versions(docs).collect():
        own, after = texts[r.doc_id], texts[(r.doc_id - 1) % 6]
        third = len(own) // 3
        edited = own[: len(own) - third] + after[:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0.3 < r.near_edited < 1 and r.near_next < 0.1 and r.n_chars == len(own)
    odd = compare_versions(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert len({r.fingerprint for r in odd if r.doc_id in (5, 6)}) == 1


def test_texts_are_dealt_once_to_meet_the_next_document(spark):
    docs = spark.createDataFrame([(n, prose(n)) for n in range(9)] + [(None, "x")], "doc_id long, text string")
    docs.write.parquet(path := new_storage_root(spark, "test"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = beside_next(spark.read.parquet(path))
        plan = found._jdf.queryExecution().executedPlan().toString()
        starts = {r.doc_id: r.next and r.next.start for r in found.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#\d+\]", plan)
    thirds = {n: len(prose(n)) // 3 for n in range(9)}
    assert starts == {None: None} | {n: prose((n - 1) % 9)[: thirds[n]] for n in range(9)}
