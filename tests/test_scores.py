"""Rules about courses taken together against a count over all sets of courses."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from mooclens.operators.scores import taken_together

SCHEMA = "SNO string, COURSE string, POINTS decimal(5,1)"


def plain_rules(rows, min_support: float, min_confidence: float) -> dict:
    taken = defaultdict(set)
    for number, course, _ in rows:
        if number is not None:
            taken[number.rstrip(" ")] |= {course.upper()} if course else set()
    count = defaultdict(int)
    for courses in taken.values():
        for size in range(1, len(courses) + 1):
            for part in combinations(sorted(courses), size):
                count[part] += 1
    rules, total = {}, len(taken)
    for part, n in count.items():
        for last in part if len(part) > 1 else ():
            rest = tuple(c for c in part if c != last)
            if n / total >= min_support and n / count[rest] >= min_confidence:
                rules[rest, last] = (n, n / count[rest], n / count[rest] / (count[last,] / total))
    return rules


@pytest.mark.parametrize(("support", "confidence"), [(0.01, 0.3), (0.07, 0.5), (0.3, 0.0)])
def test_rules_equal_a_count_of_all_sets(spark, support, confidence):
    # 100 students, so that 0.07 is a share that a product rounds up
    rows = [(f"{s}", f"CS{c:03}", None if c == 3 else s % 90) for s in range(99) for c in range(1, 8) if (s * c + s // 7) % (c + 1) == 0]
    rows += [("5  ", "cs001", None), ("5", "CS001", 3), ("5 ", "Cs002", 4), ("200", None, 1), (None, "CS001", 1)] + rows[:40]
    got = taken_together(spark.createDataFrame([(a, b, None) for a, b, _ in rows], SCHEMA), support, confidence).collect()
    expected = plain_rules(rows, support, confidence)
    assert len(got) == len(expected) > 0
    for r in got:
        assert (r.n_students, r.confidence, r.lift) == pytest.approx(expected[tuple(r.taken), r.suggested])


def test_no_scores_no_rules(spark):
    assert taken_together(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_rules_read_stored_sets_instead_of_searching_again(spark):
    rules = taken_together(spark.createDataFrame([("1", "CS1", None), ("1", "CS2", None), ("2", "CS1", None)], SCHEMA), 0.01, 0.0)
    assert rules.inputFiles() and all("/course-sets/" in path for path in rules.inputFiles())
    assert sorted((r.taken, r.suggested, r.n_students, r.confidence, r.lift) for r in rules.collect()) == [
        (["CS1"], "CS2", 1, 0.5, 1.0), (["CS2"], "CS1", 1, 1.0, 1.0)]
