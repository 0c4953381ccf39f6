"""Documents dealt into chunks of bounded length, the unit of work of jobs that look at many texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 4_000_000
OWN_CHUNKS = 1 << 40


def deal_by_length(docs: DataFrame, id_col: str, text_col: str, chunk_chars: int = CHUNK_CHARS) -> tuple[DataFrame, int]:
    """(chunk, id, text) and the number of shared chunks. Those hold about ``chunk_chars`` characters
    each; a text that would take more than a sixteenth of that has a chunk of its own."""
    length = F.coalesce(F.length(text_col), F.lit(0))
    chunks = 1 + (docs.agg(F.sum(length)).first()[0] or 0) // chunk_chars
    place = F.xxhash64(id_col, length)
    alone = chunks + F.pmod(F.xxhash64(id_col, text_col), F.lit(OWN_CHUNKS))
    chunk = F.when(length > chunk_chars // 16, alone).otherwise(F.pmod(place, F.lit(chunks)))
    return docs.select(chunk.alias("chunk"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), chunks
