"""Text operators on small built rows, held against plain Python. All texts and keys are made up."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendrisk.llm import bpe, languages, licenses, near_duplicates, order_minhash, packing, secrets, sharding
from spendrisk.llm.batches import mix, tokenizer_file
from tests.conftest import data_root

BASE = "the quick brown fox jumps over the lazy dog while seven grey geese watch from a low stone wall near the old mill and wait for rain".split()
TEXTS = [
    None, "", " ", " ".join(BASE), " ".join(BASE), " ".join(BASE[:-1] + ["snow"]), " ".join(BASE[::-1]), "İstanbul, it's 12½ — Σ. 😀 <|endoftext|>x\r\n\r\n",
    "one two", "one two", "a" * 5000, " ".join(f"word{k}" for k in range(6000)),
]
DOCS = "doc_id long, text string, lang string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_the_tokenizers_library_and_decodes_to_the_text(docs, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    encoded = bpe.encode(docs, path)
    for row in encoded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == model.encode(row.text or "", add_special_tokens=False).ids
    assert {r.doc_id: r.text for r in bpe.decode(encoded, path).collect()} == {k: t or "" for k, t in enumerate(TEXTS)}
    assert bpe.encode(nothing, path).count() == 0


def test_packing_lays_every_token_in_one_piece_without_gaps(docs, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=64).orderBy("sequence_id", "offset").collect()
    found, at = {}, 0
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(at, 64) and p.length == len(p.ids) // 4 > 0
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        at += p.length
    assert found == {k: [*model.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(TEXTS)}
    assert packing.pack(nothing, path).count() == 0


def test_near_duplicates_equal_brute_force(docs, nothing):
    def grams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in TEXTS]
    links = [(a, b) for a, b in combinations(range(len(TEXTS)), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for block in (1, 256):
        found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, block=block).collect()}
        assert {k: found[k].n_links for k in found} == {k: sum(k in pair for pair in links) for k in range(len(TEXTS))}
        assert all(found[a].class_id == found[b].class_id == min(found[a].class_id, a) for a, b in links)
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_one_of_each_group_of_near_duplicates_stays(spark):
    text, other = " ".join(BASE), " ".join(BASE[::-1])
    rows = [(7, text), (7, text), (None, text), (9, " ".join(BASE[:-1] + ["snow"])), (None, other), (None, other), (3, "one two"), (3, "three four")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, text), (None, other), (3, "one two"), (3, "three four")], key=str)


def test_repeated_and_null_ids_keep_their_own_links(spark):
    text, near, other = " ".join(BASE), " ".join(BASE[:-1] + ["snow"]), " ".join(BASE[::-1])
    rows = [(7, text), (7, text), (7, other), (None, near), (9, near), (None, "one two three"), (None, "one two three"), (7, ""), (None, None), (4, other)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = [(7, 7, 3), (7, 7, 3), (7, 4, 1), (None, 7, 3), (9, 7, 3), (None, None, 1), (None, None, 1), (7, 7, 0), (None, None, 0), (4, 4, 1)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_unlabelled_documents_stay(spark, docs):
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert [(r.doc_id, r.lang) for r in kept.orderBy("doc_id").collect()] == [(k, None) for k, t in enumerate(TEXTS) if re.search("[a-z]", t or "")]


def test_pipeline_keeps_what_it_is_given(spark, scratch_dir):
    # Texts, keys and columns are made up for this test; the columns bear names that operators use themselves.
    key = "q7Zt0pXv9LwB2nRk4YsD8hUj"
    texts = [None, "", "12 %", " ".join(BASE), " ".join(BASE), " ".join(BASE[:-1] + ["snow"]), " ".join(BASE[::-1]) + f" token={key}", "one two", "three four"]
    rows = [(k, t, "en" if k % 2 else None, k + 0.5, f"span {k}", k, {"en": k}, k) for k, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, score double, spans string, _row long, languages map<string,int>, others int"
    docs = spark.createDataFrame(rows, names)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [n.split(" ")[0] for n in names.split(", ")]
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept) == [3, 6, 7, 8] and kept[6].text.endswith(" [secret]") and kept[7].text == "one two"
    assert all(tuple(r)[3:] == rows[k][3:] and r.lang == "en" for k, r in kept.items())
    docs.write.parquet(f"{scratch_dir}/corpus/documents.parquet")
    model, found = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), {}
    for piece in corpus_pipeline.run(spark, f"{scratch_dir}/corpus").orderBy("doc_id", "start").collect():
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert found == {k: [*model.encode(r.text, add_special_tokens=False).ids, 1] for k, r in kept.items()}


def test_secrets_in_long_texts_equal_a_plain_search(spark):
    # The checksums and passwords are made up for this test.
    lines = [f"{k} é sum {k:032x}{'ab' * (k % 3)} password={k:07d}{k % 10 * 'x'} AKIA{k:011d}{k % 9 * 'Z'}" for k in range(3000)]
    text = "\n".join(lines)
    want = []
    for kind, (pattern, group, least) in secrets.PATTERNS.items():
        want += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), [0.0] * secrets.CODES**2).first().spans
    order = [*secrets.PATTERNS]
    assert [(s.start, s.end, s.kind) for s in found] == sorted(want, key=lambda s: (s[0], order.index(s[2])))
    clean, at = [], 0
    for start, end, _ in sorted(want):
        clean += [text[at:start], "[secret]"] if start >= at else []
        at = max(at, end)
    redacted = secrets.redact(spark.createDataFrame([(1, text, found), (2, text, []), (3, None, [])], "doc_id long, text string, spans array<struct<kind:string,start:int,end:int>>"))
    assert {r.doc_id: r.text for r in redacted.collect()} == {1: "".join([*clean, text[at:]]), 2: text, 3: None}


def test_order_minhash_notices_order(docs, nothing):
    sketch = order_minhash.OrderMinHash().sketch
    alike = lambda a, b: float((sketch(a) == sketch(b)).mean())
    text = " ".join(f"{a}{b}" for a in BASE for b in BASE[:9])
    edited, swapped = text[:900] + text[905:], text[len(text) // 2 :] + text[: len(text) // 2]
    assert alike(text, text) == 1 and alike(text, edited) > alike(text, swapped) > alike(text, "other words " * 90)
    prints = {r.doc_id: r.text for r in order_minhash.fingerprints(docs, ["text"]).collect()}
    assert prints[0] == prints[1] != prints[2] and prints[3] == prints[4]
    assert order_minhash.fingerprints(nothing, ["text"]).count() == 0


def test_order_minhash_sketch_equals_a_plain_one():
    omh = order_minhash.OrderMinHash(k=4, selected=3, entries=16)
    for text in [" ".join(BASE), "abcabcabcabc" * 9, "é😀" * 5, "aaaaaaaaaa"]:
        kmers, seen = omh.kmers(text), {}
        numbered = [(text[k : k + 4], seen.setdefault(text[k : k + 4], []).append(k) or len(seen[text[k : k + 4]])) for k in range(len(text) - 3)]
        # Equal k-mers differ by their number, and a numbered k-mer has one hash wherever it stands.
        assert len(kmers) == len(numbered) == len(set(kmers.tolist()))
        moved = dict(zip(numbered, kmers.tolist()))
        assert dict(zip([(text[:4], 1)], omh.kmers(text[:4]).tolist())).items() <= moved.items()
        for entry, factor in zip(omh.sketch(text).tolist(), omh.factors.tolist()):
            order = sorted(range(len(kmers)), key=lambda k: (int(kmers[k]) >> 32) * factor % 2**32)[:3]
            joint = np.zeros(1, dtype=np.uint64)
            for k in sorted(order):
                joint = mix(joint * order_minhash.MIX + kmers[k])
            assert entry == int(joint[0]) >> 48


def test_models_tell_random_strings_from_identifiers(spark):
    # Strings and names are made up for this test.
    model = secrets.fit_model(secrets.random_strings(spark).union(secrets.ordinary_words(spark.read.parquet(str(data_root() / "sf0.01" / "documents.parquet")))))
    clean = ["MAX_CONNECTION_RETRY_TIMEOUT_SECONDS", "getUserAccountBalanceFromDatabase", "https://example.com/path/to/some/article-title", "123456789012345678901234"]
    leaked = ["q8ZrT2vLx0PmWc7YdK4n", "Hn3+Vb9/tRk2XwQ7mZ1pLs0e", "9f3a61c07be2d85410fa"]
    rows = spark.createDataFrame(list(enumerate(clean + leaked)), "doc_id long, text string")
    assert {r.doc_id for r in secrets.find_secrets(rows, model).collect() if r.spans} == {4, 5, 6}


def test_dividers_and_paths_of_keys_and_values_are_no_secrets(spark):
    # Texts are made up for this test.
    model = secrets.fit_model(secrets.random_strings(spark).union(secrets.ordinary_words(spark.read.parquet(str(data_root() / "sf0.01" / "documents.parquet")))))
    clean = [mark * n for mark in "=+/_-" for n in (20, 80)] + ["+---------+---------+", "-=-=-=-=-=-=-=-=-=-=-=-", "/user=name/page=list", "/year=2024/month=06/day=30/region=north", "https://example.com//search/q=red+shoes+for+children", "//////// Settings ////////////////////"]
    rows = spark.createDataFrame(list(enumerate(clean)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in secrets.redact(secrets.find_secrets(rows, model)).collect()} == dict(enumerate(clean))


def test_random_parts_beside_secrets_of_known_form_are_found(spark):
    # The keys are made up for this test.
    model = secrets.fit_model(secrets.random_strings(spark).union(secrets.ordinary_words(spark.read.parquet(str(data_root() / "sf0.01" / "documents.parquet")))))
    key, digits = "q7Zt0pXv9LwB2nRk4YsD8hUj", "0f3a61c07be2d85410fa9c3e77b1d264"
    texts = [f"é {key}-{digits} end", f"{digits}/{key}", f"ordinary-words-before-it-{digits}", f"token={digits} {key}"]
    found = secrets.redact(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    assert {r.doc_id: r.text for r in found.collect()} == {0: "é [secret][secret] end", 1: "[secret][secret]", 2: "ordinary-words-before-it-[secret]", 3: "[secret] [secret]"}


def test_secrets_are_found_and_redacted(spark, nothing):
    token = "q7Zt0pXv9LwB2nRk4YsD8hUj"
    texts = [None, "", f"é password = 'hunter2hunter2' and {token} here", "token=short", "a" * 40 + " plainidentifierwithoutspaces"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = spark.createDataFrame([(w, False) for w in BASE + ["identifier", "without", "spaces", "plain"]], "token string, random boolean")
    found = secrets.find_secrets(rows, secrets.fit_model(secrets.random_strings(spark, 500).union(words)), least=15.0)
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found.collect()}
    assert spans[2] == [("assign", "password = 'hunter2hunter2"), ("random", token)] and not spans[0] + spans[1] + spans[3]
    assert {r.doc_id: r.text for r in secrets.redact(found).collect()}[2] == "é [secret]' and [secret] here"
    assert secrets.find_secrets(nothing, [0.0] * secrets.CODES**2).count() == 0


def test_languages_and_mixtures(spark, nothing):
    german = "der schnelle braune fuchs springt über den faulen hund während sieben graue gänse zusehen und auf regen warten".split()
    texts = [(k, " ".join(words[k % 7 :] + words[: k % 7]), lang) for k in range(40) for words, lang in [(BASE, "en") if k % 2 else (german, "de")]]
    model = languages.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    odd = [(0, None), (1, "12 %"), (2, "graue gänse warten"), (3, " ".join(BASE * 2 + german))]
    found = {r.doc_id: r for r in languages.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["und", "und", "de", "en"]
    assert set(found[3].languages) == {"de", "en"} and 0.6 < found[3].score < 0.85
    assert languages.train(nothing) is None and languages.identify(nothing, None).count() == 0


def test_languages_of_documents_held_out(spark):
    docs = spark.read.parquet(str(data_root() / "sf0.01" / "documents.parquet")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    named = languages.identify(docs.where(held_out), languages.train(docs.where(~held_out))).where("lang is not null and lang_pred != 'und'")
    right, rows = named.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200 and right >= 0.98 * rows


def test_licenses(spark):
    plain = [(k, f"{' '.join(BASE[k % 9:])}\n{' '.join(BASE[: 5 + k % 11])}", "") for k in range(60)]
    model = licenses.fit_model(licenses.training_rows(spark.createDataFrame(plain, "doc_id long, text string, lang string")))
    odd = [(0, None), (1, ""), (2, "Some words.\nReleased under the MIT License."), (3, "A fishing license is needed here."), (4, "Licensed under the Apache License, Version 2.0.\nAll rights reserved.")]
    found = {r.doc_id: r.licenses for r in licenses.document_licenses(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert found == {0: [], 1: [], 2: ["MIT"], 3: [], 4: ["Apache-2.0", "proprietary"]}


def test_long_notices_and_rows_without_ids_of_their_own(spark):
    plain = [(k, f"{' '.join(BASE[k % 9:])}\n{' '.join(BASE[: 5 + k % 11])}") for k in range(60)]
    model = licenses.fit_model(licenses.training_rows(spark.createDataFrame(plain, "doc_id long, text string")))
    # Made up for this test: a changed beginning, so that only the longest template of the family confirms the notice.
    changed = licenses.TEMPLATES["MIT"][-1].replace("hereby granted", "now given").replace("any person obtaining", "everyone receiving")
    rows = [(None, changed), (None, "Some words."), (None, "All rights reserved."), (1, "Released under the MIT License."), (1, "Licensed under CC BY 4.0."), (1, None), (1, None)]
    found = licenses.document_licenses(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id or 0, r.licenses) for r in found) == [(0, []), (0, ["MIT"]), (0, ["proprietary"]), (1, []), (1, []), (1, ["CC-BY"]), (1, ["MIT"])]


def test_wrapped_license_headers_keep_their_family(spark):
    # The programs and their owners are made up for this test.
    gnu = " * This {0} is free software{2} you can redistribute it and/or\n * modify it under the terms of the GNU {1}General Public\n * License as published by the Free Software Foundation{3} either\n * version {4} of the License, or (at your option) any later version.\n *\n * It is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY."
    headers = [
        ("GPL-3.0", "/*\n" + gnu.format("program", "", ":", ",", 3) + "\n */\nint main() {}"),
        ("GPL-2.0", "/*\n" + gnu.format("program", "", ";", ";", 2) + "\n */"),
        ("LGPL", "/*\n" + gnu.format("library", "Lesser ", ";", ";", "2.1") + "\n */"),
        ("AGPL-3.0", "/*\n" + gnu.format("program", "Affero ", ":", ",", 3) + "\n */"),
        ("BSD", "# Copyright (c) 2021, Ada Example\n#\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are\n# met:"),
        ("MPL-2.0", "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("Apache-2.0", '# Licensed under the Apache License, Version 2.0 (the "License");\r\n# you may not use this file except in compliance with the License.\r\n# You may obtain a copy of the License at\r\n#\r\n#     http://www.apache.org/licenses/LICENSE-2.0'),
        ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:'),
        ("MIT", "## License\n\nThis project is licensed under the MIT License - see the\n[LICENSE.md](LICENSE.md) file for details"),
        ("MIT", "Licensed under the MIT License"),
        ("MIT", " ".join(BASE * 20) + "\nthis tool is licensed under\nthe MIT License"),
        ("BSD", "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."),
    ]
    learned = [spark.createDataFrame([(k, f"{' '.join(BASE[k % 9:])}\n{' '.join(BASE[: 5 + k % 11])}") for k in range(60)], "doc_id long, text string"), spark.read.parquet(str(data_root() / "sf0.01" / "documents.parquet"))]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(headers)], "doc_id long, text string")
    for docs in learned:
        found = licenses.document_licenses(rows, licenses.fit_model(licenses.training_rows(docs))).collect()
        assert {r.doc_id: r.licenses for r in found} == {k: [family] for k, (family, _) in enumerate(headers)}


def test_every_shard_claims_its_first_free_slot_in_turn():
    names, slots = ["a", "b", "c", "d"], 31
    orders = [[(xxhash.xxh64_intdigest(s, seed=1) + n * (xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) + 1)) % slots for n in range(slots)] for s in names]
    assert all(sorted(order) == list(range(slots)) for order in orders)
    owner = {}
    for turn in range(slots):
        owner[next(slot for slot in orders[turn % 4] if slot not in owner)] = turn % 4
    assert sharding.lookup_table(names, slots) == [owner[slot] for slot in range(slots)]


def test_shards_are_even_and_move_little(docs):
    before, after = (sharding.lookup_table([f"s{k}" for k in range(n)], 10_007) for n in (50, 49))
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after)]) < 0.1
    placed = sharding.assign_shards(docs, F.col("text"), ["a", "b", "c"], 101).collect()
    assert len(placed) == len(TEXTS) and len({r.shard for r in placed if r.doc_id in (3, 4)}) == 1
