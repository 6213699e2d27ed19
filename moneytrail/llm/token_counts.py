"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one counts too many tokens, since a token may span their boundary.
Here each document is encoded once. The tokens' byte lengths give their character spans, and
sections take the tokens whose deciding character lies inside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.byte_bpe import default_ranks, encoding, token_ids

Section = tuple[str, int, int]


def token_spans(text: str, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token. Tokens that share one character's bytes share its place."""
    raw = np.frombuffer(text.encode(), np.uint8)
    lengths = _token_lengths(ranks)[token_ids(text, ranks)]
    ends = np.cumsum(lengths)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1 if len(raw) > len(text) else np.arange(len(raw))
    return character[ends - lengths], character[ends - 1]


_LENGTHS: dict[str, np.ndarray] = {}


def _token_lengths(ranks: str) -> np.ndarray:
    if ranks not in _LENGTHS:
        known = encoding(ranks)
        _LENGTHS[ranks] = np.array([len(known.decode_single_token_bytes(i)) for i in range(known.n_vocab)])
    return _LENGTHS[ranks]


def lines(text: str) -> list[Section]:
    """Each line with its line break, named by its number from 0; an empty text is one line."""
    found, start = [], 0
    for number, line in enumerate(text.split("\n")):
        end = min(start + len(line) + 1, len(text))
        if end > start or not number:
            found.append((str(number), start, end))
        start = end
    return found


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sections: str | None = None, rule: str = "first", ranks: str | None = None) -> DataFrame:
    """A row per document and section: ``id_col``, ``section``, ``start``, ``end``, ``n_tokens``, ``n_crossing``.

    ``sections`` names a column of array<struct<name, start, end>> with character offsets;
    sections may leave gaps or overlap. Without it, sections are the text's lines. A token
    belongs to the section that holds its first character (``rule`` "first") or its last
    ("last"), so sections that cover a text once share out its tokens exactly. ``n_crossing``
    counts those of a section's tokens that reach beyond it. A null text counts as empty;
    null sections give no rows. Repeated rows stay.
    """
    if rule not in ("first", "last"):
        raise ValueError("rule is 'first' or 'last'")
    ranks = ranks or default_ranks()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                of_row, names, numbers = [], [], []
                for row, value in enumerate(batch["text"]):
                    text = value.as_py() or ""
                    parts = lines(text) if sections is None else [tuple(x.values()) for x in batch["sections"][row].as_py() or [] if x]
                    if not parts:
                        continue
                    first, last = token_spans(text, ranks)
                    place = first if rule == "first" else last
                    starts, ends = (np.array([p[i] or 0 for p in parts]) for i in (1, 2))
                    low, high = np.searchsorted(place, starts), np.searchsorted(place, ends)
                    high = np.maximum(low, high)
                    # the other end of a token lies outside: at the section's end, or at its start
                    crossing = high - np.searchsorted(last, ends) if rule == "first" else np.searchsorted(first, starts) - low
                    of_row += [row] * len(parts)
                    names += [p[0] for p in parts]
                    numbers.append(np.stack([starts, ends, high - low, np.clip(crossing, 0, high - low)]))
                table = np.concatenate([np.empty((4, 0), int), *numbers], axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(of_row, pa.int64())), pa.array(names, pa.string()), *map(pa.array, table)], ["id", "section", "start", "end", "n_tokens", "n_crossing"])

    columns = [F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")]
    if sections:
        columns.append(F.transform(f"`{sections}`", lambda s: F.struct(s["name"].cast("string").alias("name"), s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end"))).alias("sections"))
    read = docs.select(*columns)
    key = read.schema["id"].dataType.simpleString()
    found = read.mapInArrow(counted, f"id {key}, section string, start long, end long, n_tokens long, n_crossing long")
    return found.withColumnRenamed("id", id_col)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
