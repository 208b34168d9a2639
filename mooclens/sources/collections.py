"""Document collections: scans with a declared or inferred schema, overwrite and JSON-lines sinks.

A collection is anything Spark reads as a DataFrame: a document-store
connector (``format="mongodb"`` with its options), exported JSON lines, or
Parquet.  A declaration comes in one of three forms and is turned into a
``StructType`` before reading:

* a mapping ``{field: type_word}``; type words are ``str`` (string),
  ``int`` (int), ``datetime`` (date, no time of day), ``timestamp``,
  ``array`` (array of string), and anything else falls back to string;
* a list of field names, all strings;
* one string of field names separated by spaces, all strings.

An empty declaration lets the source infer the schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type words of a declaration and the Spark types they stand for.
TYPE_WORDS = {
    "str": T.StringType(),
    "int": T.IntegerType(),
    "datetime": T.DateType(),
    "timestamp": T.TimestampType(),
    "array": T.ArrayType(T.StringType()),
}

# Formats that carry their own schema; a declaration then projects and casts.
SELF_DESCRIBING = {"parquet", "orc", "delta", "avro"}


def schema_from_declaration(declaration) -> T.StructType | None:
    """The ``StructType`` of a declaration, or None when it is empty (schema inferred)."""
    if not declaration:
        return None
    if isinstance(declaration, str):
        pairs = [(name, "str") for name in declaration.split(" ") if name]
    elif isinstance(declaration, Mapping):
        pairs = list(declaration.items())
    elif isinstance(declaration, Sequence):
        pairs = [(name, "str") for name in declaration]
    else:
        raise TypeError(f"unsupported declaration {type(declaration).__name__}")
    return T.StructType([T.StructField(name, TYPE_WORDS.get(word, T.StringType()), True) for name, word in pairs])


def load_collection(spark: SparkSession, path: str | None, fmt: str = "json", declaration=None,
                    cache: bool = False, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a collection with the declared fields only, or with the source's own schema.

    Fields missing from the source read as null.  With ``cache`` the result
    is cached for repeated use.
    """
    schema = schema_from_declaration(declaration)
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None and fmt not in SELF_DESCRIBING:
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    if schema is not None and fmt in SELF_DESCRIBING:
        present = set(df.columns)
        df = df.select(*[(F.col(f.name).cast(f.dataType) if f.name in present
                          else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
    return df.cache() if cache else df


def load_documents(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """``doc``: each JSON document of a collection as a variant, so every value keeps the type it has in its document.

    An inferred schema gives a field one type and turns or drops values of others. Read a field with
    ``try_variant_get(doc, '$.field', 'bigint')``. Lines that are no JSON have a null ``doc``.
    """
    return spark.read.options(**(options or {})).option("singleVariantColumn", "doc").json(path)


# Kinds of values in documents, by the beginning of the type that Spark reports for them.
VALUE_KINDS = {"BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "STRING": "text", "ARRAY": "list",
               "OBJECT": "object", "BOOLEAN": "boolean"}


def field_types(docs: DataFrame, time_field: str) -> DataFrame:
    """``field, type, n_documents, n_values, first_day, last_day``: the types each field of ``docs`` had, and when.

    Missing and null fields count nowhere. Values compare exactly, within their type. The days are those of
    ``time_field``, a time written as text; documents without a readable one count, but set no day. Equal values are
    combined before they move, so a value that most documents share is no burden.
    """
    day = F.try_variant_get("doc", f"$.{time_field}", "string").try_cast("date").alias("day")
    fields = docs.select("doc", day).lateralJoin(docs.sparkSession.tvf.variant_explode(F.col("doc").outer()))
    found = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kinds = F.create_map(*[F.lit(x) for pair in VALUE_KINDS.items() for x in pair])
    values = (fields.select(F.col("key").alias("field"), kinds[found].alias("type"), F.to_json("value").alias("value"), "day")
                    .where(F.col("type").isNotNull()).groupBy("field", "type", "value")
                    .agg(F.count("*").alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    return values.groupBy("field", "type").agg(F.sum("n").alias("n_documents"), F.count("*").alias("n_values"),
                                               F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def overwrite_collection(df: DataFrame, path: str | None, fmt: str = "json",
                         options: Mapping[str, str] | None = None) -> None:
    """Replace a collection's contents with ``df``."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row as text at ``path`` (a folder of part files)."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("error").text(path)
