"""Secret, quality, toxicity, licence and duplicate operators against plain versions."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import xxhash

from fraudlens.llm import licenses, quality, secrets, simhash, toxicity, vectors
from fraudlens.llm.components import connected_components

KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Credentials made up for the test.
PARTS = ["password", "PassWd: ", "secret", "ſecret=abcdef", "api_key", "APIKEY = '", "=", ":", '"', " "]
PARTS += ["token", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abcdef", "é", "漢", "\n", "zz", "x1+/"]


def test_secrets_equal_a_full_search(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(3000)] + [None, ""]
    rows = spark.createDataFrame([(n, x, 1) for n, x in enumerate(texts)], "doc_id long, text string, kind int")
    found = rows.select("doc_id", secrets.secret_spans().alias("spans"), secrets.redacted().alias("clean"))
    for row, text in zip(found.orderBy("doc_id").collect(), texts):
        expected = sorted(
            (m.start(), order, m.end())
            for order, (pattern, group, least) in enumerate(KINDS.values())
            for m in re.finditer(pattern, text or "", re.ASCII)
            if len(m[group]) >= least
        )
        spans = [(x.start, list(KINDS).index(x.kind), x.end) for x in row.spans if x.kind in KINDS]
        assert spans == expected
        assert ("[SECRET]" in row.clean) == bool(row.spans)


def test_trigram_queries_never_miss_a_match():
    assert secrets.trigram_query(r"[0-9a-f]{24,}") == []
    assert secrets.trigram_query(r"(?:ab)?") == []
    assert secrets.trigram_query(r"x*abcd+|q") == []
    assert secrets.trigram_query(r"AKIA.+") == [{frozenset({b"aki", b"kia"})}]
    assert secrets.trigram_query(r"[^a]+(?:token)+.?") == [{frozenset({b"tok", b"oke", b"ken"})}]


def measured(text):
    """The basic measures, straight from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    again = {n + k for n, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def test_quality_measures_and_verdicts(spark):
    draw = random.Random(6)
    letters = "etaoinshrdlucmfw"
    vocabulary = ["".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(900)]
    prose = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 2000))) for _ in range(12)]
    few = [" ".join(draw.choices(["a", "é#", "b\n", " c", "\x0bd"], k=draw.randint(0, 90))) for _ in range(60)]
    noise = ["".join(draw.choices("".join(map(chr, range(33, 127))), k=6000)) + " a" * 0 for _ in range(3)]
    noise = [" ".join(x[n : n + 60] for n in range(0, 6000, 60)) for x in noise]
    same = [" ".join(f"item {n} is listed here as before" for n in range(900))]
    texts = [None, *prose, *few, *noise, *same]
    rows = spark.createDataFrame([(n, x) for n, x in enumerate(texts)], "doc_id long, text string")
    found = [x[1] for x in rows.select("doc_id", quality.quality()).orderBy("doc_id").collect()]
    for row, text in zip(found, texts):
        assert tuple(row)[:6] == measured(text or "")
        assert not (row.kept and row.base_failed)
    assert all(x.kept for x in found[1:13])
    assert not any(x.kept for x in found[-4:])


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """The smallest node reachable from each node, by comparing all pairs."""
    smallest = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if smallest[a] > smallest[b] and linked(a, b):
                    smallest[a], changed = smallest[b], True
    return smallest


def test_simhash_groups_equal_all_pairs(spark):
    draw = random.Random(8)
    words = [f"w{n}" for n in range(300)]
    texts = [None, "", " \n", "One", "one", "ONE two"]
    for _ in range(12):
        text = draw.choices(words, k=150)
        for _ in range(6):
            texts.append(" ".join(text))
            text[draw.randrange(150)] = draw.choice(words)
    rows = spark.createDataFrame([(n, x, 0) for n, x in enumerate(texts)], "doc_id long, text string, first int")
    found = {x.doc_id: x for x in simhash.near_duplicates(rows).collect()}
    prints = {n: plain_fingerprint(x or "") for n, x in enumerate(texts)}
    assert {n: x.fingerprint % (1 << 64) for n, x in found.items()} == prints
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {n: x.component_id for n, x in found.items()} == expected


def test_fingerprint_links_connect_every_linked_pair(spark):
    draw = random.Random(9)
    prints = {}
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(12):
            prints.setdefault(value, len(prints))
            for _ in range(draw.randint(1, 4)):
                value ^= 1 << draw.randrange(64)
    rows = [(x - (1 << 64) if x >> 63 else x, n) for x, n in prints.items()]
    table = spark.createDataFrame(rows, "fingerprint long, first long")
    links = simhash.fingerprint_links(table.withColumn("distances", simhash.pivot_distances()))
    found = {x.node: x.component for x in connected_components(links).collect()}
    values = list(prints)
    expected = components(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    assert {n: found.get(n, n) for n in range(len(values))} == expected


def test_components_of_a_path_and_an_empty_table(spark):
    path = spark.createDataFrame([(n + 1, n) for n in range(5, 60)] + [(3, 3)], "a long, b long")
    assert {tuple(x) for x in connected_components(path).collect()} == {(n, 5) for n in range(6, 61)}
    assert connected_components(path.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    groups = [draw.normal(size=16) for _ in range(60)]
    rows = [x + draw.normal(size=16) * 0.12 for x in groups for _ in range(6)]
    rows = [x.tolist() for x in rows] + [(2 * rows[0]).tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    found = {x.vec_id: x for x in vectors.near_duplicate_vectors(table).collect()}
    units = np.array([np.array(x) / np.linalg.norm(x) for x in rows])
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([found[n].n_links for n in range(len(rows))])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.95 * near.sum()
    for n in range(len(rows), len(rows) + len(odd)):
        assert (found[n].n_links, found[n].component_id, found[n].kept) == (0, n, True)
    assert all(x.kept == (x.component_id == x.vec_id) for x in found.values())
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_rare_vector_links_are_found(spark):
    draw = np.random.default_rng(12)
    rows = draw.normal(size=(4000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = draw.normal(size=(30, 64)) / 8
    partners = rows[:30] + aside * draw.uniform(0.25, 0.42, size=(30, 1))
    rows = np.concatenate([rows, partners / np.linalg.norm(partners, axis=1, keepdims=True)])
    near = rows @ rows.T >= 0.9
    np.fill_diagonal(near, False)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {x.vec_id: x.n_links for x in vectors.near_duplicate_vectors(table).collect()}
    links = np.array([found[n] for n in range(len(rows))])
    assert near.sum() >= 50
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.95 * near.sum()


def test_vectors_travel_to_few_places(spark):
    rows = np.random.default_rng(14).normal(size=(20_000, 64)).astype("<f4")
    table = spark.createDataFrame([(n, bytearray(x.tobytes())) for n, x in enumerate(rows)], "first long, vector binary")
    shape = vectors.Shape("<f4", 64)
    centres = vectors.fit_centres(shape.units([rows.tobytes()]), 40, 0.9)
    assert vectors.centres_for_recall(table, centres, shape, 0.9, 0.99) <= 6


def test_vectors_of_a_large_centre_meet_in_parts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CENTRE_PART", 70)
    draw = np.random.default_rng(15)
    rows = draw.normal(size=(3, 8)).repeat(200, axis=0) + draw.normal(size=(600, 8)) * 0.3
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {x.vec_id: x for x in vectors.near_duplicate_vectors(table).collect()}
    assert [found[n].n_links for n in range(600)] == (near.sum(axis=1) - 1).tolist()
    expected = components(range(600), lambda a, b: near[a, b])
    assert {n: x.component_id for n, x in found.items()} == expected


def brute_segments(values):
    """Take the best part, then go on to its left and right."""
    sums = [
        (sum(values[a:b]), a, b - 1) for a in range(len(values)) for b in range(a + 1, len(values) + 1)
    ]
    best = max(sums, default=(0, 0, 0))
    if best[0] <= 0:
        return []
    _, a, b = best
    right = [(x + b + 1, y + b + 1, s) for x, y, s in brute_segments(values[b + 1 :])]
    return [*brute_segments(values[:a]), (a, b, best[0]), *right]


def test_segments_are_all_maximal_ones():
    draw = random.Random(1)
    for _ in range(1500):
        size = draw.randint(0, 13)
        hits = {n: draw.uniform(0.3, 3) for n in range(size) if draw.random() < 0.4}
        expected = brute_segments([hits.get(n, 0) - 0.25 for n in range(size)])
        found = toxicity.segments(sorted(hits.items()), cost=0.25)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in expected])


def test_toxicity_of_documents_not_learned_from(spark):
    # Insults and labels made up for the test.
    draw = random.Random(11)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ado", "ilu", "ore", "ane", "ust")]
    rows = []
    for n in range(600):
        text = draw.choices(words, k=draw.randint(5, 120))
        toxic = n % 5 == 0
        for _ in range(3 * toxic):
            text[draw.randrange(len(text))] = draw.choice(["vrokking", "vrokker", "Zump"])
        rows.append((n, " ".join(text), int(toxic)))
    table = spark.createDataFrame([*rows, (600, None, None)], "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 400").select("doc_id", "toxic")
    model = toxicity.learn(table.drop("toxic"), labels)
    found = {x.doc_id: x.found for x in table.select("doc_id", toxicity.toxicity(model).alias("found")).collect()}
    right = sum((found[n].score >= toxicity.THRESHOLD) == bool(toxic) for n, _, toxic in rows[400:])
    assert right >= 196
    assert not found[600].passages
    nothing = toxicity.learn(table.drop("toxic"), labels.limit(0))
    assert table.select(toxicity.toxicity(nothing)["score"].alias("s")).where("s > 0.01").count() == 0


def test_toxicity_follows_the_shares_of_all_labels(spark, monkeypatch):
    # Insults and labels made up for the test; every second toxic text has no insult.
    monkeypatch.setattr(toxicity, "LEARNED_DOCUMENTS", 100)
    draw = random.Random(13)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ado", "ilu", "ore", "ane", "ust")]
    rows = []
    for n in range(1500):
        text = draw.choices(words, k=60)
        for _ in range(8 * (n % 30 == 0)):
            text[draw.randrange(60)] = draw.choice(["vrokking", "vrokker", "Zump"])
        rows.append((n, " ".join(text), int(n % 15 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.drop("toxic"), table.select("doc_id", "toxic"))
    scores = [x[0] for x in table.select(toxicity.toxicity(model)["score"], "doc_id").orderBy("doc_id").collect()]
    assert all((x >= toxicity.THRESHOLD) == (n % 30 == 0) for n, x in enumerate(scores))
    assert sum(scores) / len(scores) == pytest.approx(1 / 15, abs=0.02)


def test_license_families(spark):
    lines = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "licensed under cc by-nc 4.0": "CC-BY-NC",
        "He lost his fishing license in the storm": "unknown",
    }
    rows = [(n, f"First line\n{line}\n") for n, line in enumerate(lines)] + [(99, None), (98, ""), (97, "Nothing")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.license_statements(documents, licenses.train(spark)).collect()
    assert {x.text: (x.family, x.paragraph) for x in found} == {x: (y, 1) for x, y in lines.items()}


def test_license_notices_in_other_words(spark):
    lines = {
        "Available under CC-BY-SA 4.0": "CC-BY-SA",
        "Distributed under the BSD 3-Clause terms": "BSD",
        "Released under GPLv3": "GPL-3.0",
        "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "GNU General Public License, version 2": "GPL-2.0",
        "GNU Affero General Public License version 3": "AGPL-3.0",
        "CC BY-ND 4.0": "CC-BY-ND",
        "CC BY-NC-SA 4.0": "CC-BY-NC-SA",
        "This file is not released under the MIT License": "unknown",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "Redistribution of this license without permission is a crime": "unknown",
    }
    others = ["Released under the title Blue Moon", "Held by the clerk under section 4.0"]
    documents = spark.createDataFrame(list(enumerate([*lines, *others])), "doc_id long, text string")
    found = licenses.license_statements(documents, licenses.train(spark)).collect()
    assert {x.text: x.family for x in found} == lines


#: The notices that source files carry, wrapped as they are there.
HEADERS = {
    "MIT": """MIT License

Copyright (c) 2024 The authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "GPL-3.0": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
}


def test_wrapped_license_headers(spark):
    before, after = "Some prose\nof short lines\n", "\nand more of it\nto the end"
    texts = {family: before + header + after for family, header in HEADERS.items()}
    rows = [(n, text) for n, text in enumerate(texts.values())]
    documents = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    found = licenses.license_statements(documents, licenses.train(spark)).collect()
    for n, family in enumerate(texts):
        assert {x.family for x in found if x.doc_id == n} - {"unknown"} == {family}, found


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.01]), (3, [1.0, 2.0, 3.0, 0.0]), (4, [5.0]), (5, [2.0]), (6, [-5.0])]
    rows += [(10 + n, [float(n == k) for k in range(8)]) for n in range(8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {x.vec_id: (x.n_links, x.component_id) for x in vectors.near_duplicate_vectors(table).collect()}
    linked = {1: (1, 1), 2: (1, 1), 4: (1, 4), 5: (1, 4)}
    assert found == {x: linked.get(x, (0, x)) for x, _ in rows}


def test_large_blocks_keep_all_links(monkeypatch):
    draw = np.random.default_rng(12)
    prints = draw.integers(0, 1 << 24, 1500, np.uint64)  # a block: the other bits are equal
    near = prints[:300] ^ (np.uint64(1) << draw.integers(0, 24, 300, np.uint64))
    prints = np.unique(np.concatenate([prints, near, near ^ np.uint64(3)]))
    monkeypatch.setattr(simhash, "GATHERED", 40)
    apart = np.bitwise_count(prints[:, None] ^ prints) <= 3
    together = np.zeros_like(apart)
    for group in simhash.divided(prints, 3):
        together[np.ix_(group, group)] = True
    assert (together | ~apart).all() and together.mean() < 0.5


def test_many_unlinked_fingerprints_in_one_block_take_seconds(spark):
    draw = np.random.default_rng(13)
    prints = np.unique(draw.integers(0, 1 << 38, 100_000))
    rows = [(int(x), n) for n, x in enumerate(prints)]
    frame = spark.createDataFrame(rows, "fingerprint long, first long")
    began = time.monotonic()
    links = simhash.fingerprint_links(frame.withColumn("distances", simhash.pivot_distances()), 3)
    assert links.count() < len(prints)
    assert time.monotonic() - began < 60
