"""Cutting knowledge-base files into sections and size-bounded chunks.

A file is split at every LF followed by ``## `` (the marker is dropped);
white-space-only sections are skipped.  A section of at most ``size``
characters is one chunk.  A longer one is cut at ``. `` into sentences and
folded greedily: when the current piece plus the next sentence would exceed
``size`` the piece is emitted (if non-empty) and the sentence starts a new one
without its ``. ``; otherwise the sentence and ``. `` are appended.  Pieces are
stripped and kept even when empty.  An over-long sentence stays whole.

The whole cut is one expression per file row (``split``, ``filter``,
``aggregate``, ``flatten``) followed by a single ``posexplode``: chunk numbers
come from array positions, so no shuffle or window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import strip_ws

CHUNK_SIZE = 500
SECTION_MARK = "\n## "


def sections(content: Column) -> Column:
    """Non-blank sections of a file, unstripped, in text order."""
    return F.filter(F.split(content, SECTION_MARK, -1), lambda s: strip_ws(s) != F.lit(""))


def _fold_sentences(section: Column, size: int) -> Column:
    sentences = F.split(section, "\\. ", -1)
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit("").alias("cur"))

    def step(acc: Column, s: Column) -> Column:
        cur = acc["cur"]
        emitted = F.when(cur != F.lit(""), F.array_append(acc["out"], cur)).otherwise(acc["out"])
        return F.when(
            F.length(cur) + F.length(s) > F.lit(size),
            F.struct(emitted.alias("out"), s.alias("cur")),
        ).otherwise(F.struct(acc["out"].alias("out"), F.concat(cur, s, F.lit(". ")).alias("cur")))

    def finish(acc: Column) -> Column:
        return F.when(acc["cur"] != F.lit(""), F.array_append(acc["out"], acc["cur"])).otherwise(acc["out"])

    return F.aggregate(sentences, start, step, finish)


def pieces(section: Column, size: int = CHUNK_SIZE) -> Column:
    """Size-bounded pieces of one section, unstripped."""
    return F.when(F.length(section) <= F.lit(size), F.array(section)).otherwise(_fold_sentences(section, size))


def chunk_texts(content: Column, size: int = CHUNK_SIZE) -> Column:
    """All stripped chunks of a file, in text order."""
    nested = F.transform(sections(content), lambda s: pieces(s, size))
    return F.transform(F.flatten(nested), strip_ws)


def chunk_files(files: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """One row per chunk: chunk_id, path, chunk_index, content."""
    exploded = files.select("path", F.posexplode(chunk_texts(F.col("content"), size)).alias("pos", "content"))
    return exploded.select(
        F.concat(F.col("path"), F.lit("::chunk"), F.col("pos").cast("string")).alias("chunk_id"),
        "path",
        F.col("pos").cast("int").alias("chunk_index"),
        "content",
    )


def section_rows(files: DataFrame) -> DataFrame:
    """One row per non-blank section (before size splitting)."""
    return files.select(
        "path", F.posexplode(sections(F.col("content"))).alias("section_index", "section")
    )


def chunks_of_source(chunks: DataFrame, path: str) -> DataFrame:
    """All chunks of one file; a filter on the path, no shuffle."""
    return chunks.where(F.col("path") == F.lit(path)).select("chunk_id", "chunk_index", "content")
