"""Reply-ordered conversations from messages that quote each other.

Lines that begin with ``>`` are quotes, one level for each sign. A quoted passage (a paragraph of one level)
is normalised and hashed, and the hash finds the message of the conversation that wrote it first, as a paragraph,
a line or a sentence. Those links join messages into threads. Quotes that were found are then removed, and so are
those that a line announces; other lines with such a sign, like a console's prompt, are text and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mooclens.llm.components import components
from mooclens.storage import ensure_checkpoint_dir

QUOTE = re.compile(r"\s{0,3}((?:>\s?)+)(.*)", re.DOTALL)
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")
ANNOUNCEMENT = re.compile(r".{0,200}\b(?:wrote|writes|said|schrieb|a écrit|escribió)\s*:\s*")


def quote_level(line: str) -> tuple[int, str]:
    """How deeply a line is quoted, and the line without its quote signs."""
    found = QUOTE.fullmatch(line)
    return (found[1].count(">"), found[2]) if found else (0, line)


def passage_hash(lines: list[str]) -> int:
    """A passage's hash, whatever its case, line breaks and spacing."""
    return xxhash.xxh3_64_intdigest(" ".join(" ".join(lines).lower().split())) - (1 << 63)


def sentences(lines: list[str]) -> list[str]:
    return [s for s in SENTENCE_END.split(" ".join(lines)) if s.strip()]


def parse_message(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """``text, passage`` of each piece of a message, and ``level, passage, hash, whole`` of what it wrote or quotes.

    ``passage`` is the hash of a quoted paragraph, null in a piece of the message's own. Announced quotes are in no
    piece. Own paragraphs (level 0) count by themselves and by line and sentence, quoted ones by sentence as well.
    """
    raw = (text or "").split("\n")
    lines = [quote_level(line) for line in raw]
    pieces, written, at, announced, passage = [], [], 0, False, None
    while at < len(lines):
        level, filled, end = lines[at][0], bool(lines[at][1].strip()), at + 1
        while end < len(lines) and lines[end][0] == level and bool(lines[end][1].strip()) == filled:
            end += 1
        own = end
        if not level:
            passage = None
            announced = filled and end < len(lines) and lines[end][0] > 0 and bool(ANNOUNCEMENT.fullmatch(lines[end - 1][1]))
            own -= announced
        body = [line for _, line in lines[at:own]]
        if filled and body:
            whole = passage_hash(body)
            passage = whole if level else None
            parts = {passage_hash([part]) for part in (sentences(body) if level else [*sentences(body), *body])} - {whole}
            written += [(level, whole, whole, True), *((level, whole, part, False) for part in parts)]
        if body and not (level and announced):
            pieces.append(("\n".join(raw[at:own]), passage))
        at = end
    return pieces, written


def reply_threads(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, thread, position, turn, reply_to, role, text``: every message in its thread, without quotes.

    ``thread`` is the first turn of a group of messages linked by quotes, ``position`` counts from 1 and never
    puts a reply before what it answers, and ``reply_to`` is the latest earlier turn quoted at the lowest level
    found. A passage belongs to the first turn that wrote it; one that nobody wrote whole counts as found if all its
    sentences are. Messages that quote nothing known start a thread;
    those with a null conversation or turn stay alone with a null thread. Null texts count as empty. Repeated
    messages stay and share a thread; other columns are left out.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.struct(fields)) for fields in (
            [("text", pa.string()), ("passage", pa.int64())],
            [("level", pa.int32()), ("passage", pa.int64()), ("hash", pa.int64()), ("whole", pa.bool_())])]
        for batch in batches:
            found = zip(*map(parse_message, batch.column(3).to_pylist())) if batch.num_rows else ((), ())
            own = [pa.array([[dict(zip(names, row)) for row in rows] for rows in column], kind)
                   for column, kind, names in zip(found, kinds, (("text", "passage"), ("level", "passage", "hash", "whole")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *own], names=["conv_id", "turn", "role", "pieces", "written"])

    ensure_checkpoint_dir(messages.sparkSession)
    parsed = messages.select(F.col(conversation_col).cast("bigint"), F.col(turn_col).cast("bigint"),
                             F.col(role_col).cast("string"), F.col(text_col)).mapInArrow(
        parse, "conv_id bigint, turn bigint, role string, pieces array<struct<text:string,passage:bigint>>, "
               "written array<struct<level:int,passage:bigint,hash:bigint,whole:boolean>>").checkpoint()
    passages = parsed.select("conv_id", "turn", F.inline("written")).where("turn is not null")
    written = passages.where("level = 0").groupBy("conv_id", "hash").agg(F.min("turn").alias("source"))
    source = F.when(F.col("source") < F.col("turn"), F.col("source"))
    known = (passages.where("level > 0").distinct().join(written, ["conv_id", "hash"], "left").withColumn("source", source)
                     .groupBy("conv_id", "turn", "level", "passage")
                     .agg(F.max(F.when(F.col("whole"), F.col("source"))).alias("whole"),
                          F.collect_set(F.when(~F.col("whole"), F.col("source"))).alias("parts"),
                          F.bool_and(F.when(~F.col("whole"), F.col("source").isNotNull())).alias("complete"))
                     .withColumn("sources", F.when(F.col("whole").isNotNull(), F.array("whole")).when(F.col("complete"), F.col("parts")))
                     .where("sources is not null").select("conv_id", "turn", "level", "passage", "sources").checkpoint())
    quoted = known.select("conv_id", "turn", "level", F.explode("sources").alias("source")).distinct()
    removed = known.groupBy("conv_id", "turn").agg(F.collect_set("passage").alias("removed"))

    message = lambda turn: F.struct(F.col("conv_id"), F.col(turn).alias("turn"))
    roots = components(quoted.select(message("turn").alias("a"), message("source").alias("b"))).select(
        F.col("node.conv_id").alias("conv_id"), F.col("node.turn").alias("turn"), F.col("root.turn").alias("thread"))
    answers = quoted.groupBy("conv_id", "turn").agg(F.min(F.struct("level", (-F.col("source")).alias("latest"))).alias("m")).select(
        "conv_id", "turn", (-F.col("m.latest")).alias("reply_to"))
    kept = F.filter("pieces", lambda p: p["passage"].isNull() | ~F.coalesce(F.array_contains("removed", p["passage"]), F.lit(False)))
    text = F.btrim(F.array_join(F.transform(kept, lambda p: p["text"]), "\n"), F.lit("\n"))
    parsed = parsed.join(removed, ["conv_id", "turn"], "left").select("conv_id", "turn", "role", text.alias("text"))
    threads = (parsed.join(roots, ["conv_id", "turn"], "left").join(answers, ["conv_id", "turn"], "left")
                     .withColumn("thread", F.when(F.col("conv_id").isNotNull(), F.coalesce("thread", "turn"))))
    order = Window.partitionBy("conv_id", "thread").orderBy("turn", "role", "text")
    return threads.select("conv_id", "thread", F.row_number().over(order).alias("position"), "turn", "reply_to", "role", "text")
