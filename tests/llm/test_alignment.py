"""Token alignment, centroid clusters and URL rules against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from mooclens.llm import centroid_clusters, token_alignment, url_rules
from mooclens.llm.bpe import text_decoder
from tests.llm.conftest import TEXTS


def plain_groups(text: str | None, a, b, a_bytes: list[bytes]) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    whole = (" " + text).encode()
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text))
    pieces = ([a_bytes[i] for i in ids[0]],
              [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids[1], b.id_to_piece(ids[1]))])
    if any(b"".join(p) != whole for p in pieces):
        return []
    ends = [list(itertools.accumulate(map(len, p))) for p in pieces]
    cuts, groups = set(ends[0]) & set(ends[1]), []
    for k in (0, 1):
        number = 0
        for i, e in zip(ids[k], ends[k]):
            if number == len(groups):
                groups.append(([], []))
            groups[number][k].append(i)
            number += e in cuts
    return groups


@pytest.mark.parametrize("block", [1, 5000, 1 << 21])
def test_alignment_equals_a_plain_version(spark, odd_texts, tokenizers_dir, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", block)
    paths = [os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    more = {20: "a ▁ b", 21: " two  spaces", 22: "=" * 999, 23: "<s> and </s> <unk>", 24: "ｆｕｌｌ　width\tﬁ\r\n"}  # odd characters
    docs = odd_texts.select("doc_id", "text", "n_tokens").unionByName(
        spark.createDataFrame([*more.items(), (None, "no id")], "doc_id long, text string"), allowMissingColumns=True)
    groups = {i: plain_groups(t, a, b, text_decoder(paths[0]).pieces) for i, t in (TEXTS | more | {None: "no id"}).items()}
    links = {i: Counter(p for g in own for p in itertools.product(*g)) for i, own in groups.items()}
    count = Counter(p for i in [*links, 5] for p in links[i])  # document 5 stands in the table twice
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)

    rows, pairs = token_alignment.align_tokenizers(docs, *paths)
    rows = rows.collect()
    assert Counter(r.doc_id for r in rows) == Counter([*groups, 5])
    for r in rows:
        own, linked = groups[r.doc_id], links[r.doc_id]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in own)
        assert r.asDict() == {
            "doc_id": r.doc_id, "n_a": sum(len(g[0]) for g in own), "n_b": sum(len(g[1]) for g in own), "n_groups": len(own),
            "n_links": linked.total(), "n_best": sum(n for p, n in linked.items() if count[p] == best[p[0]]),
            "count_sum": sum(n * count[p] for p, n in linked.items()),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if own else ""}
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs.collect()} == {p: (n, n == best[p[0]]) for p, n in count.items()}
    assert token_alignment.align_tokenizers(docs.limit(0), *paths)[0].count() == 0


def plain_clusters(rows: list, k: int, rounds: int, width: int, scale: int) -> list[tuple]:
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = defaultdict(list)
        for (_, v), (_, c) in zip(kept, assign()):
            own[c].append(v)
        for c, members in own.items():
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    final, inertia = assign(), Counter()
    for d, c in final:
        inertia[c] += d
    return [(i, c, d, inertia[c], inertia.total(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for (i, _), (d, c) in zip(kept, final)]


@pytest.mark.parametrize(("k", "rounds"), [(4, 3), (500, 2), (1, 0)])
def test_clusters_equal_a_plain_version(spark, k, rounds):
    own = random.Random(5)
    rows = [(i, [own.gauss(i % 3, 0.4) for _ in range(6)]) for i in range(120)]
    rows += rows[:9] + [(None, [0.5] * 6), (200, None), (201, []), (202, [1.0] * 5), (203, [1.0] * 5 + [None]),
                        (204, [1.0] * 5 + [math.nan]), (205, [math.inf] + [1.0] * 5), (206, [0.0] * 6), (207, [-0.01] * 6)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found = centroid_clusters.cluster_vectors(table, k, rounds, width=6, scale=64)
    assert Counter(map(tuple, found.collect())) == Counter(plain_clusters(rows, k, rounds, 6, 64))
    assert centroid_clusters.cluster_vectors(table.limit(0), k, rounds, width=6).count() == 0


def plain_verdict(url: str | None, rules: list[tuple]) -> tuple:
    head, mark, rest = (url or "").partition("://")
    host, path = "", ""
    if mark:
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h) + len(p), len(h), v, h + p) for h, p, v in rules
               if h and p is not None and v and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fitting, default=None)
    return (host, path, best[3].lower() if best else None, best[2] if best else "allow")


def test_url_verdicts_equal_a_plain_version(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block"),
             ("Shop.net", "", "block"), ("a.org", "/x/part", "block"), ("a.org", "/x/part", "allow"), ("", "/", "block"), ("b.org", None, "block")]
    hosts = ["com", "example.com", "www.example.com", "EXAMPLE.com", "notexample.com", "x.y.www.example.com", "shop.net", "my.shop.net",
             "a.org", "b.org", "example.com:80", "", ".", "a..com", "é.com"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/fr/a/b/c", "/x/part", "/x/parts?y=/en/", "/x/par", "?q=/en/", "#/en/", "//en/", "/en/#a?b", "/\n/en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme", "://", "https://example.com/en/?u=http://a.org/x/part", "x" * 200_000, "http://" + "a." * 20_000 + "com/" + "en/" * 20_000]
    rows = [(i if i % 7 else None, u, "kept out") for i, u in enumerate([*urls, *urls[:20]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    expected = Counter((i, *plain_verdict(u, [r for r in rules if r[:3] != ("a.org", "/x/part", "allow")])) for i, u, _ in rows)
    assert Counter(map(tuple, url_rules.judge_urls(pages, table).collect())) == expected
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0), default="block").collect()} == {"block"}
