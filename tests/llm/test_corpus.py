"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from vinledger.llm import (bwt_merge, html_text, licenses, mixing, packing, quality, repeats, shingle_join,
                           tokens, toxicity, vector_links)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def rows():
    """Random prose with copies, near copies, shared passages, nulls and blanks."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 2, 9, 40, 120]))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    texts += [texts[7], texts[7], texts[8] + "\n" + passage, passage + texts[9], passage]
    for _ in range(15):
        words = texts[4].split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", "One", "one", "\U0001f600" * 60, "x" * 5000, "a b c " * 300]
    return [(i * 3 + 1, t, draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s2", None]), "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 50)])
def test_shingle_links(rows, documents, words, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        found = [w.lower() for w in WORD.findall(text or "")]
        sets[doc_id] = ({tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
                        or ({tuple(found)} if found else set()))
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root, degree = components(sets, links), collections.Counter(i for link in links for i in link)
    got = {tuple(r) for r in shingle_join.link_documents(
        documents, words, percent, most_documents=4).collect()}
    assert got == {(i, len(sets[i]), root[i], degree[i]) for i in sets}


def test_repeats(rows, documents):
    first = {}
    data = {doc_id: (text or "").encode() for doc_id, text, *_ in sorted(rows, key=lambda r: r[0])}
    expected = set()
    for doc_id, text in data.items():
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 49):
            if first.setdefault(text[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = True
        rest = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected.add((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()))
    assert {tuple(r) for r in repeats.remove_repeats(documents).drop("rest").collect()} == expected


def test_merged_transforms_find_the_smallest_holder():
    random_bytes = np.random.default_rng(5)
    strings = random_bytes.integers(97, 99, (40, 12)).astype(np.uint8)
    owners = random_bytes.permutation(40)
    got = bwt_merge.smallest_holders(strings, owners, starts=8, depth=5, shard_rows=7)
    for row in range(40):
        for start in range(8):
            held = strings[row, start:start + 5].tobytes()
            assert got[row, start] == min(o for s, o in zip(strings, owners, strict=True)
                                          if held in {s[c:c + 5].tobytes() for c in range(8)})


def test_quality_counts(rows, documents):
    got = {r.doc_id: r for r in quality.judge_quality(documents).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)


def test_quality_limits_part_labelled_junk_from_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    judged = quality.judge_quality(spark.read.parquet(f"{tables}/documents.parquet")).where("not base_failed")
    kept = {good: [r.kept for r in judged.join(labels, "doc_id").where(f"quality = {good}").collect()]
            for good in (0, 1)}
    assert len(kept[0]) > 10 and not any(kept[0])
    assert len(kept[1]) > 100 and all(kept[1])


def test_mix_meets_targets_and_repeats_itself(rows, documents):
    got = mixing.mix_sources(documents).toPandas()
    assert len(got) == len(rows)
    assert got["target"].groupby(got["source"], dropna=False).first().sum() == pytest.approx(1.5 * got["size"].sum())
    for _, part in got.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max()
    assert (got["taken"] <= 2 * got["size"]).all()
    again = mixing.mix_sources(documents.repartition(7)).toPandas()
    assert got.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()


def test_packing_fills_bins_without_conflicts(rows, documents):
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text, *_ in rows}
    texts = {doc_id: text for doc_id, text, *_ in rows}
    got = packing.pack_documents(documents, capacity=128, source_slots=4).toPandas()
    assert got.groupby("doc_id")["n_words"].sum().to_dict() == sizes
    for _, held in got.dropna(subset="bin").groupby("bin"):
        assert held["n_words"].sum() <= 128
        assert len({texts[i] for i in held["doc_id"]}) == len(held)


def test_vector_links(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 16))
    vectors[100:160] = vectors[0] + 0.1 * draw.normal(size=(60, 16))
    vectors[160:180] = vectors[1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), *odd])],
                               "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = components(range(305), np.argwhere(linked).tolist())
    got = {r.vec_id: r for r in vector_links.link_vectors(df, leaf_size=40, max_rows=30).collect()}
    assert len(got) == 305
    wanted = np.append(linked.sum(axis=1), [0] * 5)
    assert sum(r.n_links for r in got.values()) >= 0.97 * wanted.sum()
    assert all(r.n_links <= wanted[i] for i, r in got.items())
    assert all(got[i].component_id == root[i] and got[i].kept == (root[i] == i) for i in [*range(180), *range(300, 305)])


def test_vectors_of_every_length_link(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(50, 8)).tolist() + [[1.0, 2.0], [2.0, 4.0], [2.0, -1.0], [3.0], [5.0], [-3.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(df).collect()}
    assert [got[i] for i in range(50, 56)] == [(1, 50), (1, 50), (0, 52), (1, 53), (1, 53), (0, 55)]
    assert vector_links.link_vectors(df.where("false")).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><script>var x = "</p>"</script></head><body><header>Site</header>
        <nav><a href=a>Home</a></nav><article><h1>Fish &amp; chips</h1><p>First  long
        paragraph with <b>bold words<br>in it.<p>Short.</article><div class="comments"><p>Great post, I really
        liked every single word of it.</div><aside>More</aside><footer>End</footer>"""
    assert html_text.main_text(page) == "Fish & chips\n\nFirst long paragraph with bold words in it.\n\nShort."
    assert [html_text.main_text(p) for p in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


LONG = "<p>" + "A long paragraph of the article that goes on and on. " * 6 + "</p>"
LONG_TEXT = LONG[3:-5]


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><body><h1>Top</h1>{}", "Top\n\n{}"),                 # the head's end is left out
    ("<body><nav>Menu</nav><form action=x>{}</form>", "{}"),                             # one form around the page
    ("<body><div class='no-sidebar'>{}</div>", "{}"),
    ("<body><div class='sidebar'><p>Links and news.</div>{}", "{}"),
    ("<body><nav>Menu</nav><h1>Title</h1><div>{}</div><footer>End</footer>", "Title\n\n{}"),
    ("<body><article>{}<p>One <script>f()</script>two <button>Go</button>three.</article>", "{}\n\nOne two three."),
    ("<body><article>{}</article><div class=comments>{}{}{}{}{}</div>", "{}"),           # comments outweigh it
])
def test_content_survives_odd_markup(page, text):
    assert html_text.main_text(page.replace("{}", LONG)) == text.replace("{}", LONG_TEXT.strip())


def test_toxicity_learns_and_sees_through_disguise(spark):
    # Made-up labels: documents with the invented insult are toxic.
    draw = random.Random(1)
    def text(toxic):
        words = draw.choices(["calm", "river", "stone", "green", "light", "paper"], k=30)
        return " ".join([*words, "grumblor", *words] if toxic else words)
    labelled = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)],
                                     "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled)
    probe = spark.createDataFrame([(1, "calm grumblor river"), (2, "calm GRUMBL0R river"), (3, "calm river"),
                                   (4, None), (5, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(probe, lexicon).collect()}
    assert min(score[1], score[2]) > 0.7 > 0.3 > max(score[3], score[4], score[5])


def test_licenses(spark):
    df = spark.createDataFrame([
        (1, "Intro.\nReleased under the MIT License.\nmit-license, MIT license"), (2, "permit license"),
        (3, "x\nLicensed under CC BY-NC 4.0."), (4, None), (5, "GNU General Public License")],
        "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(df).collect()}
    assert got == {1: (10, 3, 4, 8, "mit", "mit"), 2: (2, 0, None, None, "", ""),
                   3: (8, 0, None, None, "", "cc-by-nc"), 4: (0, 0, None, None, "", ""),
                   5: (4, 1, 1, 1, "gpl", "gpl")}


def test_wrapped_and_neighbouring_licence_notices(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
    three = "Released under the MIT license. Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."
    df = spark.createDataFrame([(1, bsd), (2, three), (3, three.replace(". ", ".\n")), (4, "Licensed under CC BY 4.0"),
                                (5, "no licence\n\nat all"), (6, f"x\n{bsd}\n{three}")], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(df).collect()}
    assert got == {1: "bsd", 2: "apache,cc-by-nc,mit", 3: "apache,cc-by-nc,mit", 4: "cc-by", 5: "",
                   6: "apache,bsd,cc-by-nc,mit"}


def test_tokens_count_where_they_start():
    starts = tokens.section_starts("ab\ncdé\n".encode())
    assert starts.tolist() == [0, 3]
    # The second token crosses the boundary and counts for the first section.
    assert tokens.count_by_section(starts, np.array([2, 2, 3, 1])).tolist() == [2, 2]


@pytest.mark.parametrize("job", [
    shingle_join.link_documents, repeats.remove_repeats, quality.judge_quality, mixing.mix_sources,
    packing.pack_documents, licenses.scan_licenses])
def test_empty_tables_and_missing_ids(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "some words " * 40, None, None, None)] * 2 + [(5, None, None, None, None)]
    assert job(spark.createDataFrame(odd, SCHEMA)).count() == 3


def test_batches_hold_whole_groups_of_bounded_size():
    keys = np.repeat([1, 2, 3, 4, 5, 6], [2, 3, 9, 1, 1, 4])
    ranges = list(repeats.batches_of_groups(keys, 5))
    assert ranges == [(0, 5), (5, 14), (14, 16), (16, 20)]      # the third group alone is larger
    assert list(repeats.batches_of_groups(keys[:0], 5)) == []


def test_only_surroundings_that_agree_beside_the_anchor_are_compared():
    side, anchor = 26, b"a" * repeats.GRAM
    texts = [b"l" * 8 + b"m" * 18 + anchor + b"r" * 26, b"x" * 8 + b"m" * 18 + anchor + b"r" * 8 + b"s" * 18,
             b"y" * 26 + anchor + b"t" * 26, b"z" * 26 + anchor + b"t" * 13 + b"u" * 13, b"o" * 26 + anchor + b"o" * 26]
    rows = np.array([list(t) for t in texts], dtype=np.uint8)
    assert repeats.may_share(rows, side).tolist() == [True, True, False, False, False]
