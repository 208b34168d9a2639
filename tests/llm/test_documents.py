"""Quality ledger, licences, boilerplate lines, near copies, vectors and quoted replies against plain versions."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from mooclens.llm import (license_digests, license_texts, line_spread, quality_ledger, quoted_replies, signature_trees,
                          vantage_trees)
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w),
            len(lines) - len(set(lines)), len(repeated))


def test_ledger_measures_and_applies_policies(odd_texts, spark, scratch_dir):
    ledger = quality_ledger.stored_ledger(odd_texts, f"{scratch_dir}/ledger")
    rows = ledger.collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(tuple(r)[1:6] == measured(TEXTS[r.doc_id]) for r in rows)
    kept = {r.doc_id for r in ledger.where(quality_ledger.passes("base")).collect()}
    assert kept == {i for i, t in TEXTS.items() if (m := measured(t))[0] >= 50 and 100 * m[4] <= 50 * m[0]}
    found = {r.rule: (r.failed, r.failed_alone, r.passing_without) for r in quality_ledger.ablation(ledger, "base").collect()}
    short = sum(r.n_words < 50 for r in rows)
    both = sum(r.n_words < 50 and 100 * r.n_repeat_words > 50 * r.n_words for r in rows)
    assert found["few_words"] == (short, short - both, len([r for r in rows if r.failed_rules & 3 in (0, 1)]))
    assert quality_ledger.build_ledger(odd_texts.limit(0)).count() == 0


def test_licences_match_whatever_their_spelling(spark):
    mit = license_texts.MIT
    shouted = "Copyright (c) 2020 Ann\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace("\n", " \n")
    docs = spark.createDataFrame([(1, shouted), (2, mit + " and more"), (3, None), (4, ""), (5, "intro\nReleased  under the MIT licence!\nend")],
                                 "doc_id long, text string")
    digests = license_digests.license_digests(license_digests.known_licenses(spark))
    assert {tuple(r) for r in license_digests.scan_licenses(docs, digests).collect()} == {(1, "text", "MIT"), (5, "line", "MIT")}
    assert license_digests.scan_licenses(docs.limit(0), digests).count() == 0


def test_full_licence_texts_are_found_with_their_headings(spark):
    long = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0"]
    texts = [(i, license_texts.full_text(i)) for i in long]
    texts += [("Apache-2.0", re.sub(r"(?<=\S)\n *(?=\S)", " ", texts[0][1])),
              ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Ann\nAll rights reserved.\n\n"
               + "\n\n".join((license_texts.BSD_2, license_texts.BSD_3_CLAUSE, license_texts.BSD_DISCLAIMER)))]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id long, text string")
    digests = license_digests.license_digests(license_digests.known_licenses(spark))
    found = license_digests.scan_licenses(docs, digests).where("part = 'text'").collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(k, i) for k, (i, _) in enumerate(texts)]


def test_lines_on_many_sites_go(spark):
    body = "a sentence that only this document has, number {}"
    rows = [(k, f"menu\n{body.format(k)}\n\n menu ", f"s{k % 4}") for k in range(8)]
    rows += [(100 + k, "copied whole", f"s{k}") for k in range(4)]
    rows += [(200, "menu", None), (201, None, "s1"), (202, "", "s2"), (0, rows[0][1], "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = Counter(map(tuple, line_spread.remove_spread_lines(docs, min_sites=4).collect()))
    clean = [(i, f"{body.format(i)}\n" if t and t.startswith("menu\n") else t, s) for i, t, s in rows]
    assert got == Counter(clean)
    assert line_spread.remove_spread_lines(docs, min_sites=5).exceptAll(docs).count() == 0
    assert line_spread.remove_spread_lines(docs.limit(0)).count() == 0


def test_short_pages_lose_a_long_menu_and_copies_stay(spark):
    menu = "courses and teachers of all faculties\nterms of use and privacy of this site"
    rows = [(k, f"{menu}\n{f'a long text that only page {k} has, ' * 9}", f"s{k}") for k in range(4)]
    rows += [(10, f"{menu}\nshort page", "s0"), (11, menu, "s1")]
    copied = "first line of a copied text\nsecond line of a copied text"
    rows += [(20 + k, copied, f"s{k}") for k in range(4)] + [(30, f"{copied}\nseen at Ann's", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_spread.remove_spread_lines(docs, min_sites=4).collect()}
    assert got == {i: t.removeprefix(f"{menu}\n") for i, t, _ in rows}


def test_short_lines_go_only_with_longer_boilerplate(spark):
    menu = "Home\nterms of use and privacy\nContact"
    body = "if (page == {0}) {{{{\n  show the text of page {0}\n}}}}\nYes.\n是的。\nthat was the code of page {0}\n}}}}"
    rows = [(k, f"{menu}\n{body.format(k).format()}\n\n版权所有不得转载", f"s{k}") for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = line_spread.remove_spread_lines(docs, min_sites=4, short_words=line_spread.SHORT_WORDS)
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got == {k: body.format(k).format() + "\n" for k in range(4)}


def test_similar_documents_equal_brute_force(spark, odd_texts):
    rng = np.random.default_rng(1)
    texts = dict(TEXTS)
    for base in range(6):  # families of near copies around the threshold
        words = [f"w{x}" for x in rng.integers(0, 400, 120)]
        for copy in range(12):
            own = list(words)
            for at in rng.integers(0, len(own), copy // 2):
                own[at] = f"x{rng.integers(1000)}"
            texts[1000 + base * 100 + copy] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    lower = {c: c + 32 for c in range(65, 91)}
    for n, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, t in texts.items():
            words = WORD.findall((t or "").translate(lower))
            sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        root = {i: i for i in sets}
        for i in sorted(sets):
            for j in sorted(sets):
                if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    a, b = sorted((root[i], root[j]))
                    root = {k: a if r == b else r for k, r in root.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in signature_trees.similar_documents(docs, n, percent).collect()}
        assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert signature_trees.similar_documents(docs.limit(0)).count() == 0


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(signature_trees, "FILTER_SHINGLES", 3000)
    monkeypatch.setattr(signature_trees, "PART_SHINGLES", 300)
    words = [f"w{k}" for k in range(100)]
    # a chain: each text is linked to its neighbours only
    texts = [(k, " ".join([f"n{j}" for j in range(4 * k)][-40:] + words[:100 - min(40, 4 * k)])) for k in range(10)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = signature_trees.similar_documents(docs, 1, 80).collect()
    monkeypatch.undo()
    assert sorted(whole) == sorted(signature_trees.similar_documents(docs, 1, 80).collect())


@pytest.mark.parametrize("relax, least", [(1.0, 1.0), (1.5, 0.5)])
def test_nearest_vectors(spark, relax, least, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF", 16)
    monkeypatch.setattr(vantage_trees, "SHARD_VECTORS", 200)
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)).astype(np.float32))]
    vectors += [(1000 + i, vectors[0][1]) for i in range(9)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0, 2.0]), (2005, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    rows = vantage_trees.nearest_vectors(table, table.where("vec_id % 50 = 0"), 5, relax).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors}
    hits = total = 0
    for q in (i for i in unit if i % 50 == 0):
        best = sorted((-round(float(unit[q] @ v), 12), i) for i, v in unit.items() if i != q)[:5]
        got = [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q]
        hits, total = hits + len({i for _, i in best} & set(got)), total + 5
        if relax == 1:
            assert got == [i for _, i in best]
    assert hits >= least * total
    assert vantage_trees.nearest_vectors(table.limit(0), table).count() == 0


def test_quotes_lead_to_reply_order(spark):
    # chat turns made up for the test
    rows = [(1, 0, "user", "How do I sort a list?\nIt is long."), (1, 1, "assistant", "> how do I sort\n> a list? It is  long.\n\nUse sorted()."),
            (1, 2, "user", "Unrelated question"),
            (1, 3, "user", "Ann wrote:\n> > How do I sort a list?\n> > It is long.\n> Use sorted().\nThanks!"),
            (1, 4, "user", None), (2, 0, "user", "> Use sorted().\nother conversation"), (None, 1, "user", "> x"), (1, None, "user", "y")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): tuple(r)[1:] for r in quoted_replies.reply_threads(messages).collect()}
    assert got[1, 0] == (0, 1, 0, None, "user", rows[0][3])
    assert got[1, 1] == (0, 2, 1, 0, "assistant", "Use sorted().")
    assert got[1, 3] == (0, 3, 3, 1, "user", "Thanks!")
    assert got[1, 2][0] == 2 and got[1, 4][-1] == "" and got[2, 0][0] == 0 and got[None, 1][0] is None
    assert len(got) == len(rows)
    assert quoted_replies.reply_threads(messages.limit(0)).count() == 0


def test_only_quotes_that_are_found_or_announced_go(spark):
    # chat turns made up for the test
    rows = [(1, 0, "First thought. Second thought! A third\nline of it."), (1, 1, "> Second thought!\nWhy?"),
            (1, 2, "> line of it.\n>\n> First thought. A third line of it.\nBoth."), (1, 3, ">>> print(1)\n1\n> from some article\nSee?"),
            (1, 4, "Bob wrote:\n> from some article\n>> Why?\nYes."), (1, 5, "> Why?\n> nobody said this\nHm."), (1, 1, "> Second thought!\nWhy?"),
            (1, 6, "x " * 300_000 + "\n> Hm."), (2, 0, "> First thought.")]
    messages = spark.createDataFrame([(*r, "user", 1) for r in rows], "conv_id long, turn long, text string, role string, thread int")
    got = sorted((r.conv_id, r.turn, r.text, r.reply_to, r.thread) for r in quoted_replies.reply_threads(messages).collect())
    assert got == [
        (1, 0, rows[0][2], None, 0), (1, 1, "Why?", 0, 0), (1, 1, "Why?", 0, 0), (1, 2, "Both.", 0, 0), (1, 3, rows[3][2], None, 3),
        (1, 4, "Yes.", 1, 0), (1, 5, rows[5][2], None, 5), (1, 6, "x " * 300_000, 5, 5), (2, 0, "> First thought.", None, 0)]


def test_columns_with_any_name_stay_in_line_removal(spark):
    lines = [f"the same banner on every site\nown text number {i} which is much longer than the banner above it" for i in range(12)]
    names = ["_places", "_lines", "_rest", "_key", "_row", "line", "a.b"]
    docs = spark.createDataFrame([(i, t, f"site{i}", *names) for i, t in enumerate(lines)], ["doc_id", "text", "source", *names])
    cleaned = line_spread.remove_spread_lines(docs)
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect())) == sorted((i, t.split("\n")[1], f"site{i}", *names) for i, t in enumerate(lines))


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_low_quality(spark, docs, small_dir), small_dir)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    placed = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in placed.select("doc_id").distinct().collect()} <= {r.doc_id for r in kept.select("doc_id").collect()}


def test_pipeline_decides_by_row_whatever_the_ids(spark, small_dir):
    import corpus_pipeline

    def prose(name: str) -> str:
        return " ".join(f"{name}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))

    rows = [(None, prose("one")), (None, prose("two")), (1, prose("three")), (1, "too short"), (2, prose("four")), (2, prose("four")),
            (None, prose("four")), (None, prose("five")), (None, prose("five"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = corpus_pipeline.drop_low_quality(spark, docs, small_dir)
    assert Counter(map(tuple, good.collect())) == Counter(r for r in rows if r[1] != "too short")
    left = corpus_pipeline.drop_near_duplicates(spark, good, small_dir)
    assert Counter(map(tuple, left.collect())) == Counter({r for r in rows if r[1] != "too short"} - {(None, prose("four"))})


def test_unrelated_texts_hardly_meet():
    rng, edges = np.random.default_rng(3), signature_trees.size_bands(80)
    sets = [np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64)) for n in range(250, 750) for _ in range(4)]
    keys = np.concatenate([np.unique(signature_trees.segment_keys(s, 80, edges)) for s in sets])
    assert np.unique(keys, return_counts=True)[1].max() < 10  # of 2,000 texts


def test_memory_of_a_block_does_not_grow_with_its_pairs():
    rng = np.random.default_rng(4)
    bits = np.full((4000, 4), (1 << 64) - 1, np.uint64)  # so full that they tell no two sets apart
    tracemalloc.start()
    pairs = sum(len(left) for left, _ in signature_trees.close_pairs(bits, rng.integers(290, 300, 4000), np.arange(4000), 80))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 4000 * 3999 // 2
    assert most < 150e6  # all pairs at once take over 500 MB
