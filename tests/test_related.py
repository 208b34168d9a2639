"""Related items against the cosine of every pair."""

from __future__ import annotations

import math
import random
from pathlib import Path
from collections import Counter, defaultdict

import pytest
from mooclens.plans import text_jobs


def every_similarity(rows: list[tuple]) -> dict[object, dict[object, float]]:
    counts = defaultdict(Counter)
    for item, term in rows:
        counts[item][term] += 1
    spread = Counter(t for own in counts.values() for t in own)
    weights = {i: {t: n * math.log((len(counts) + 1) / (spread[t] + 1)) for t, n in own.items()} for i, own in counts.items()}
    length = {i: math.sqrt(sum(w * w for w in own.values())) for i, own in weights.items()}
    return {i: {j: s for j, other in weights.items() if i != j and length[i] and length[j]
                and (s := sum(w * other.get(t, 0) for t, w in own.items()) / length[i] / length[j]) > 0}
            for i, own in weights.items()}


def check(found: list, expected: dict, k: int) -> None:
    by_item = defaultdict(list)
    for item, rank, other, similarity in sorted(map(tuple, found)):
        by_item[item].append(similarity)
        assert rank == len(by_item[item])
        assert similarity == pytest.approx(expected[item][other])
    for item, own in expected.items():
        assert by_item[item] == pytest.approx(sorted(own.values(), reverse=True)[:k])


def test_related_courses(spark, odd_dir):
    rows = [tuple(r) for r in text_jobs.course_terms(spark, odd_dir).collect()]
    assert rows and all(i and len(t) > 1 and t == t.lower() for i, t in rows)
    check(text_jobs.related_courses_query(spark, odd_dir).collect(), every_similarity(rows), text_jobs.RELATED_COURSES)
