"""Documents whose fields have several types keep every value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mooclens.sources import collections as coll

# made up for the test, one line deliberately broken
LINES = ['{"at": "2017-05-01 01:00:00", "n": 12, "tag": "art"}', '{"at": "2017-05-02", "n": "12", "tag": ["art"]}',
         '{"at": "soon", "n": 12, "tag": null, "more": {"x": true}}', "{}", '{"at": ', '{"n": 12.5, "new": false}']


def test_each_type_of_a_field_is_reported(spark, scratch_dir):
    path = f"{scratch_dir}/docs"
    spark.createDataFrame([(x,) for x in LINES], "value string").write.text(path)
    docs = coll.load_documents(spark, path)
    got = {(r.field, r.type): tuple(r)[2:] for r in coll.field_types(docs, "at").collect()}
    first, second = dt.date(2017, 5, 1), dt.date(2017, 5, 2)
    assert got == {("at", "text"): (3, 3, first, second), ("n", "number"): (3, 2, first, first), ("n", "text"): (1, 1, second, second),
                   ("tag", "text"): (1, 1, first, first), ("tag", "list"): (1, 1, second, second),
                   ("more", "object"): (1, 1, None, None), ("new", "boolean"): (1, 1, None, None)}
    numbers = docs.select(F.try_variant_get("doc", "$.n", "double").alias("n")).where("n IS NOT NULL")
    assert sorted(r.n for r in numbers.collect()) == [12.0, 12.0, 12.0, 12.5]
