"""Operators on document texts against brute force. Texts, secrets and labels are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from freshline.llm import byte_bpe, decontamination, licenses, near_duplicates, quality, secret_scan, toxicity
from freshline.llm.hashing import shingles, word_hashes

DOCS = "doc_id bigint, text string, lang string, similarity double"  # similarity clashes with a result column
ODD = [(1, None, None, 0.1), (2, "", "en", None), (3, " \n\t", "en", 0.3), (4, "one", "", 0.4), (4, "one", "", 0.4),
       (None, "a b c d e f", "en", 0.5), (5, "word, " * 30_000, "en", 0.6)]


def some_text(seed: int, n: int, vocabulary: int = 2_000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_odd_and_empty_tables_have_defined_results(spark, odd):
    none = odd.where("false")
    labels = spark.createDataFrame([(1, 0), (4, None)], "doc_id bigint, toxic int")
    items = spark.createDataFrame([(1, None), (2, "two words")], "item_id bigint, text string")
    ranks = byte_bpe.ranks_file()
    for per_document in (quality.judged, secret_scan.secrets, near_duplicates.near_duplicates, secret_scan.masked,
                         lambda d: byte_bpe.encoded(d, ranks), lambda d: toxicity.scored(d, toxicity.trained(d, labels))):
        assert per_document(odd).count() == len(ODD)
        assert per_document(none).count() == 0
    for found in (licenses.licensed, lambda d: decontamination.contaminated(d, items)):
        assert found(odd).count() == found(none).count() == 0
    classes = {(r["doc_id"], r["class_id"]) for r in near_duplicates.near_duplicates(odd).collect()}
    assert classes == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (None, None)}


def test_quality_measures():
    for seed in range(200):
        draw = random.Random(seed)
        text = "".join(draw.choice(["a", "b b", " ", "\n", "é#", "\x85", "|", "\n\n", "aa aa aa"]) for _ in range(draw.randrange(40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert quality.measure(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_rejects_a_text_unlike_its_language(spark):
    plain = [(k, " ".join(w if j % 4 else "the" for j, w in enumerate(some_text(k, 200))), "en", 0.0) for k in range(30)]
    shouted = (99, " ".join(f"{w.upper()}!!" for w in some_text(99, 200)).replace("0", "$"), "en", 0.0)
    kept = {r["doc_id"]: r["kept"] for r in quality.judged(spark.createDataFrame([*plain, shouted], DOCS)).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_secret_spans(spark):
    key = "q7Zr2LmX9vBt4KcW8nHs5TyJ3pGd6FaE"
    texts = ["é password = 'hunter22' x AKIA" + "A1B2" * 4, "token: short", "0123456789abcdef01234567 Secret:abc=def", f"see {key} here", None]
    rows = secret_scan.secret_report(spark.createDataFrame([(k, t, "en", 0.0) for k, t in enumerate(texts)], DOCS)).collect()
    got = {r["doc_id"]: r for r in rows}
    assert got[0]["spans"] == "assign:2:22,access:26:46"
    assert got[0]["base_sha256"] == hashlib.sha256(got[0]["spans"].encode()).hexdigest()
    assert (got[1]["n_assign"], got[1]["spans"]) == (0, "")
    assert got[2]["spans"] == "hex:0:24,assign:25:39"
    assert got[3]["spans"] == "random:4:36" and got[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = {r["doc_id"]: r["text"] for r in secret_scan.masked(spark.createDataFrame([(k, t, "en", 0.0) for k, t in enumerate(texts)], DOCS)).collect()}
    assert masked[3] == "see [removed] here" and masked[1] == texts[1] and masked[4] is None


def test_tokens_equal_those_of_tiktoken():
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_file())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    letters = [chr(c) for c in (*range(256), 0x2003, 0x3000, 0x200B, 0x4E2D, 0x1F600, 0x301)]
    texts = ["".join(draw.choice(letters if draw.random() < 0.5 else "aab 'st\n") for _ in range(draw.randrange(80))) for _ in range(3_000)] + ["a" * 5_000]
    encoder = byte_bpe.Encoder(ranks)
    for _ in range(2):  # the second time all words are known
        found = list(encoder.encode(texts))
        assert [ids for part in found for ids in part.to_pylist()] == [other.encode_ordinary(text) for text in texts]
        assert [raw for part in found for raw in encoder.decode(part).to_pylist()] == [text.encode() for text in texts]


def test_benchmark_items_are_found_wherever_they_stand():
    items = [(k, " ".join(some_text(1_000 + k, 12 + 9 * k))) for k in range(30)]
    index = decontamination.ItemIndex(items)
    texts, want = [], set()
    for k, (item, passage) in enumerate(items):
        words = passage.split()
        if len(words) > 60:
            words[len(words) // 2] = "changed"
        texts.append(" ".join([*some_text(k, 37 * k), *words, *some_text(2_000 + k, 50)]).title() + ".")
        want.add((k, item))
    texts += [" ".join(some_text(5_000 + k, 400)) for k in range(20)]
    assert {(text, item) for text, item, _, _ in index.matches([word_hashes(t) for t in texts])} == want


def test_near_duplicates_equal_brute_force(spark):
    texts = {}
    for group in range(40):
        words = some_text(group, 120)
        for copy in range(1 + group % 5 * 8):
            own = list(words)
            for change in range(copy % 3):
                own[(copy * 31 + change * 50) % 120] = f"new{copy}"
            texts[len(texts)] = " ".join(own)
    sets = {k: set(shingles(word_hashes(t)).tolist()) for k, t in texts.items()}
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(
        spark.createDataFrame([(k, t, "en", 0.0) for k, t in texts.items()], DOCS)).collect()}
    parent = {k: k for k in texts}

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a in texts:
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert classes == {k: root(k) for k in texts}


def test_licence_notices():
    known = licenses.Templates(licenses.TEMPLATES)
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    rest = licenses.TEMPLATES["mit"][2].removeprefix(notice)
    text = f"Text.\n\nALL RIGHTS RESERVED\nmore words of a text here\n\n{notice}\n{rest}\n\nLicensed under the Apache License, version 2.0!"
    assert [(line, name) for line, name, _ in known.matches(text)] == [(2, "all-rights-reserved"), (5, "mit"), (8, "apache-2.0")]


def test_toxicity_on_held_out_texts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = toxicity.document_toxicity(spark, base).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    right = {label: np.mean([r["predicted"] == label for r in rows if r["toxic"] == label]) for label in (0, 1)}
    clean, toxic = (np.array([r["score"] for r in rows if r["toxic"] == label]) for label in (0, 1))
    assert (toxic[:, None] > clean).mean() > 0.97  # few labels: about 340 toxic texts to learn from, in four languages
    assert right[0] > 0.98 and right[1] > 0.75


def test_toxicity_learns_from_every_labelled_text(spark):
    ids = spark.range(8_000).withColumnRenamed("id", "doc_id")
    learnt = ids.where(~toxicity.held_out()).where(f"pmod(xxhash64(doc_id), {toxicity.CALIBRATE}) != 0").orderBy("doc_id").toPandas()["doc_id"].tolist()
    # Made-up texts: each word is in three of them.
    rows = [(doc_id, f"word{k // 3}", k // 3 % 2) for k, doc_id in enumerate(learnt[:4_500])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.trained(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert all(model.rows[toxicity.buckets(text)].all() for _, text, _ in rows)


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    shared = some_text(1, 60)
    texts = {}
    for k in range(400):
        own = some_text(100 + k, 90, 50_000)
        texts[2 * k + 1_000] = " ".join([*shared, *own])
        if k % 4 == 0:
            texts[2 * k + 1_001] = " ".join([*shared, *own[:-3], "another", "end"])
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(
        spark.createDataFrame([(k, t, "en", 0.0) for k, t in texts.items()], DOCS)).collect()}
    assert classes == {k: k - k % 2 for k in texts}


def test_edited_copies_of_one_text_form_one_class_with_all_their_links(spark):
    words = some_text(1, 200)
    texts = {500: words}
    for k in (k for k in range(1_001) if k != 500):
        texts[k] = list(words)
        for change in random.Random(k).sample(range(5, 195), 3):
            texts[k][change] = f"new{k}x{change}"
    texts = {k: " ".join(own) for k, own in texts.items()}
    sets = [set(shingles(word_hashes(texts[k])).tolist()) for k in sorted(texts)]
    links = [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                links[a] += 1
                links[b] += 1
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(k, t, "en", 0.0) for k, t in texts.items()], DOCS)).collect()
    assert {r["class_id"] for r in rows} == {0}
    found = {r["doc_id"]: r["n_links"] for r in rows}
    assert sum(found.values()) >= 0.99 * sum(links) and all(found[k] <= links[k] for k in found)


def test_benchmark_items_with_a_changed_passage_are_found():
    items = [(k, " ".join(some_text(1_000 + k, n))) for k, n in enumerate([13, 22, 31, 40, 60, 90, 150, 250, 250, 400, 600, 600, 600, 1_500] * 4)]
    index = decontamination.ItemIndex(items)
    texts, want = [], set()
    for k, (item, passage) in enumerate(items):
        words = passage.split()
        run = (len(words) - 4) // 9  # changed at one end, this leaves a similarity of 0.8
        inner = run - 4
        for first, changed in ((0, run), (len(words) - run, run), *([(len(words) // 3, inner), (len(words) // 2, inner)] if inner > 0 else [])):
            own = [*words[:first], *(f"x{j}" for j in range(changed)), *words[first + changed:]]
            want.add((len(texts), item))
            texts.append(" ".join([*some_text(k, 37), *own, *some_text(2_000 + k, 50)]))
    assert {(text, item) for text, item, _, _ in index.matches([word_hashes(t) for t in texts])} == want


def test_quality_rejects_texts_in_another_language_or_without_function_words(spark):
    def text(seed: int, lang: str, share: float = 0.3) -> str:
        draw = random.Random(seed)
        common = quality.COMMON_WORDS.get(lang, "none").split()
        return " ".join(draw.choice(common[:12]) if draw.random() < share else w for w in some_text(seed, 200))

    clean = [(k, text(k, ("en", "fr")[k % 2]), ("en", "fr")[k % 2], 0.0) for k in range(120)]
    bad = [(900, text(900, "fr"), "en", 0.0), (901, text(901, "en"), "fr", 0.0), (902, text(902, "en", 0.0), "en", 0.0)]
    rows = quality.judged(spark.createDataFrame([*clean, *bad], DOCS)).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {900, 901, 902}


def test_licence_notices_inside_longer_lines():
    known = licenses.Templates(licenses.TEMPLATES)
    long = licenses.TEMPLATES["apache-2.0"][1]
    text = ("Foo is a library. Licensed under the MIT License.\n\n"
            f"Some words about the tool come first. {long} Then more words of the text follow, all on one line. Copyright A. All rights reserved. The end.\n\n"
            "A notice that starts in one line is licensed\nunder the BSD License and ends in the next one.\n\nThe license of the text is not stated under all rights.")
    assert [(line, name) for line, name, _ in known.matches(text)] == [(0, "mit"), (2, "apache-2.0"), (2, "all-rights-reserved"), (4, "bsd")]


def test_random_strings_of_letters_are_secrets_and_long_words_are_not(spark):
    # The keys are made up for the test.
    draw = random.Random(5)
    lower, both = ("".join(draw.choice(letters) for _ in range(64)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
    plain = ["counterrevolutionaries", "electroencephalographically", "internationalization", "uncharacteristically", "state-of-the-art-solutions-for-everyone",
             "Donaudampfschifffahrtsgesellschaft", "getUserAccountInformationService", "usr/local/share/documentation/examples", "pneumonoultramicroscopicsilicovolcanoconiosis"]
    texts = [f"see {lower} here", f"see {both} here", *(f"see {word} here" for word in plain)]
    rows = secret_scan.secret_report(spark.createDataFrame([(k, t, "en", 0.0) for k, t in enumerate(texts)], DOCS)).collect()
    assert {r["doc_id"]: r["spans"] for r in rows if r["spans"]} == {0: "random:4:68", 1: "random:4:68"}


@pytest.mark.parametrize("text,name", [
    ("Foo is licensed under the GNU General Public License, version 2.", "gpl-2.0"),
    ("Released under the GNU Lesser General Public License version 2.1", "lgpl-2.1"),
    ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
     " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "lgpl-3.0"),
    ("It comes under the GNU Affero General Public License, version 3, like all our tools", "agpl-3.0"),
    ("Licensed under the GNU GPL v3", "gpl-3.0"), ("Photos: CC BY-ND 4.0", "cc-by-nd-4.0"), ("CC BY-NC-SA 4.0", "cc-by-nc-sa-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "cc-by-nc-nd-4.0"),
    ("Text under CC BY 2.5 since 2009", "cc-by-2.5"), ("See the MIT License for 3 more files", "mit"),
])
def test_similar_licences_are_told_apart(text, name):
    assert {found for _, found, _ in licenses.Templates(licenses.TEMPLATES).matches(text)} == {name}


def test_every_template_is_its_own_licence_also_inside_other_words():
    """Each template against all templates by brute force, alone and within a sentence."""
    known = licenses.Templates(licenses.TEMPLATES)
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            own, marks = licenses.bigrams(licenses.words_of(text)), licenses.telling(licenses.words_of(text))
            alike = {other for other, others in licenses.TEMPLATES.items() for t in others
                     if licenses.telling(licenses.words_of(t)) == marks and 2 * len(own & licenses.bigrams(licenses.words_of(t))) >= 0.85 * (len(own) + len(licenses.bigrams(licenses.words_of(t))))}
            assert alike == {name}
            assert {found for _, found, _ in known.matches(text)} == {name}
            assert {found for _, found, _ in known.matches(f"Our words before it. {text} And ours behind it.")} == {name}


def test_short_keys_are_found_beside_very_many_ordinary_names(spark):
    """Keys and names are made up; the names are joined from words as programs do it."""
    draw = random.Random(4)
    words = "get set user name from data base table index value count order customer import export handler request factory manager phone report".split()
    joined = ["_".join, "-".join, lambda w: "".join(map(str.title, w))]
    names = [draw.choice(joined)(draw.choices(words, k=8))[:draw.choice([24, 32, 40])].rstrip("_-") + draw.choice(["", "7", "42"]) for _ in range(100_000)]
    keys = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=32)) for _ in range(40)]
    texts = [(k, " , ".join(names[k * 100:(k + 1) * 100]), "en", 0.0) for k in range(1_000)] + [(5_000 + k, f"see {key} !", "en", 0.0) for k, key in enumerate(keys)]
    found = {r["doc_id"] for r in secret_scan.secrets(spark.createDataFrame(texts, DOCS)).where("exists(spans, s -> s.kind = 'random')").collect()}
    assert len(found & set(range(5_000, 5_040))) >= 36
    assert not found & set(range(1_000))


def test_near_copies_in_a_crowd_are_linked_without_comparing_them(spark):
    draw = random.Random(6)
    core = list(range(200))
    sets = [(k, 0, sorted({*draw.sample(core, 200 - changed), *(1_000 * k + 1_000 + j for j in range(changed))}))
            for k in range(3_000) for changed in [draw.choice([0, 3, 8]) if k % 100 else 25]]
    rows = spark.createDataFrame(sets, "doc_id bigint, crowd bigint, tokens array<int>")
    held = np.zeros((len(sets), 200), np.float32)
    for k, _, tokens in sets:
        held[k, [t for t in tokens if t < 200]] = 1
    both, size = held @ held.T, np.array([len(t) for _, _, t in sets])
    linked = both / (size[:, None] + size[None, :] - both) >= 0.8
    np.fill_diagonal(linked, False)
    want = linked.sum(1)
    links = Counter()
    for r in near_duplicates.linked_crowds(rows).collect():
        links[r["a"]] += r["links"]
    assert [links[k] for k in range(len(sets))] == want.tolist()
    assert near_duplicates.dealt_out(near_duplicates.with_nearness(rows)).count() < 1.5 * len(sets)


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    items = [(k, " ".join(some_text(7_000 + k, 30))) for k in range(20)]
    docs = spark.createDataFrame([(k, f"before it {text} behind it", "en", 0.0) for k, text in items], DOCS)
    monkeypatch.setattr(decontamination, "MAX_ITEMS", 6)
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, k) for k, _ in items]
