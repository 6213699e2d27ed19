"""Byte-level BPE encoding and decoding of whole texts.

A token never crosses the boundary of a pre-token, so a text can be encoded in pieces that
end at such boundaries. Texts up to ``chunk_chars`` characters are one piece. Longer ones are
read in overlapping chunks, each in a task of its own. A chunk that starts in the middle of
a pre-token soon finds the true boundaries again: whatever came before, one always lies
between a visible character and white space. Where two chunks agree on a boundary in their
overlap, the text is cut there; where they don't, it isn't, and the piece is longer.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.sources.workspace import new_run_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP = 256


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file: on each line a token in base64 and its id."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_ids(text: str, ranks: str) -> np.ndarray:
    """Ids of a text; strings that look like special tokens are ordinary text."""
    return encoding(ranks).encode_to_numpy(text, disallowed_special=())


def boundaries(chunk: str, first: bool, overlap: int) -> tuple[list[int], list[int]]:
    """Pre-token ends after a visible character, in the chunk's first and last ``overlap`` characters.

    The first list is what the chunk supposes; the second holds only ends that are sure: the
    chunk has started at a true boundary or passed one since. A pre-token that touches the
    chunk's end may go on behind it, so its end isn't listed.
    """
    heads, tails, sure = [], [], first
    for match in regex.finditer(PATTERN, chunk):
        end = match.end()
        if end == len(chunk) or chunk[end - 1].isspace():
            continue
        sure = sure or chunk[end].isspace()
        if end <= overlap:
            heads.append(end)
        if sure and end >= len(chunk) - overlap:
            tails.append(end)
    return heads, tails


def _id_column(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32))


def _encode_pieces(pieces: DataFrame, ranks: str) -> DataFrame:
    """``pieces`` with its last column, a text, replaced by the array ``ids``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                ids = _id_column([token_ids(text.as_py(), ranks) for text in batch.columns[-1]])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    *others, _ = pieces.schema.fields
    return pieces.mapInArrow(encoded, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "ids array<int>"]))


def _stitched(texts: DataFrame, ranks: str, chunk_chars: int, overlap: int) -> DataFrame:
    """Encode long texts chunk by chunk; rows are (id, text), and may repeat."""
    spark = texts.sparkSession
    folder = new_run_folder(spark, "long-texts")
    texts.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                starts = range(0, len(text), chunk_chars)
                yield pd.DataFrame({"row": row, "start": starts, "chunk": [text[s : s + chunk_chars + overlap] for s in starts]})

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [boundaries(chunk, start == 0, overlap) for start, chunk in zip(batch["start"], batch["chunk"], strict=True)]
            lists = {name: [[s + x for x in f[i]] for s, f in zip(batch["start"], found, strict=True)] for i, name in enumerate(("heads", "tails"))}
            yield pd.DataFrame({"row": batch["row"], "start": batch["start"], **lists})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text, cuts in zip(batch["row"], batch["text"], batch["cuts"], strict=True):
                ends = [0, *(cuts if cuts is not None else []), len(text)]
                yield pd.DataFrame({"row": row, "start": ends[:-1], "piece": [text[a:b] for a, b in zip(ends, ends[1:], strict=False)]})

    marked = rows.select("row", "text").mapInPandas(chunks, "row long, start long, chunk string").repartition("row", "start")
    marked = marked.mapInPandas(marks, "row long, start long, heads array<long>, tails array<long>")
    next_heads = F.lead("heads").over(Window.partitionBy("row").orderBy("start"))
    agreed = marked.select("row", F.array_min(F.array_intersect("tails", next_heads)).alias("cut")).where("cut is not null")
    cuts = agreed.groupBy("row").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
    cut = rows.select("row", "text").join(cuts, "row", "left").mapInPandas(pieces, "row long, start long, piece string")
    encoded = _encode_pieces(cut.repartition("row", "start"), ranks)
    joined = encoded.groupBy("row").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("start", "ids"))), lambda x: x["ids"])).alias("ids"))
    return rows.select("row", "id").join(joined, "row").select("id", "ids")


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP) -> DataFrame:
    """``id_col`` and ``ids`` (array of int) for each row of ``docs``.

    A null text counts as empty and has no ids. Repeated rows stay; other columns are ignored.
    """
    ranks = ranks or default_ranks()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    whole = _encode_pieces(texts.where(F.length("text") <= chunk_chars), ranks)
    long = _stitched(texts.where(F.length("text") > chunk_chars), ranks, chunk_chars, overlap)
    return whole.unionByName(long).withColumnRenamed("id", id_col)


def decode(ids: np.ndarray, ranks: str) -> bytes:
    """The tokens' raw bytes, joined; part of a text may end within a character."""
    return encoding(ranks).decode_bytes(ids.tolist())


@cache
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id below ``size`` in decimal with a space behind, padded with zero bytes."""
    width = len(str(size)) + 1
    text = np.array([f"{i} ".encode() for i in range(size)], dtype=f"S{width}")
    table = text.view(np.uint8).reshape(size, width)
    return table, table > 0


def id_text(ids: np.ndarray, size: int) -> bytes:
    """The ids in decimal, joined by one space."""
    table, used = _decimals(size)
    return table[ids][used[ids]].tobytes()[:-1]


def encoding_digests(encoded: DataFrame, id_col: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to."""
    ranks = ranks or default_ranks()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = encoding(ranks).n_vocab
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for row in batch["ids"]:
                ids = row.values.to_numpy()
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(id_text(ids, size)).hexdigest())
                of_bytes.append(hashlib.sha256(decode(ids, ranks)).hexdigest())
            columns = [batch[id_col], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    key = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(digests, f"`{id_col}` {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    return encoding_digests(encode(spark.read.parquet(f"{folder}/documents.parquet")))
