"""Language identification with string kernels.

Two texts are alike in so far as they share character n-grams of one to three letters,
whatever their counts: k(x, z) = |X & Z| / sqrt(|X| |Z|) over the sets of n-grams. Kernel ridge
regression, one language against the rest, works on a Nystroem approximation of this kernel:
each text is described by its similarity to a few hundred landmark texts. Since the kernel
is a product of presence vectors, landmarks and weights fold into one matrix, and scoring a
batch of texts is a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: n-grams are hashed to this many places.
PLACES = 1 << 15
#: At most so many labelled texts are learned from, taken in turn from each language.
TRAINING_TEXTS = 2_000
LANDMARKS = 256
RIDGE = 1e-2
UNKNOWN = "und"
_PIECE = 1 << 20
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def mark_ngrams(text: str, present: np.ndarray) -> None:
    """Set the places of the text's n-grams; the whole text counts, piece by piece."""
    for start in range(0, len(text), _PIECE):
        letters = np.frombuffer(text[start : start + _PIECE + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.full(len(letters), 1, np.uint32)
        for n in range(min(3, len(letters))):
            code = code[: len(letters) - n] * _MIX[n] + letters[n:]
            present[(code * _MIX[0]) >> np.uint32(32 - 15)] = 1


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class Model:
    """``weights`` has a row per n-gram place and a column per language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """From 0 to 1 for each text and language; 0.5 is the border between it and the rest."""
        norm = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return np.clip((present @ self.weights / norm + 1) / 2, 0, 1)


def fit(packed: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model:
    """Fit on presence vectors, one row of packed bits per text."""
    languages = sorted(set(labels))

    def unit(rows: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(rows, axis=1).astype(np.float32)
        return bits / np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))

    chosen = unit(packed[:: max(1, -(-len(packed) // landmarks))])
    similarity = np.concatenate([unit(packed[i : i + 256]) @ chosen.T for i in range(0, len(packed), 256)]).astype(float)
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    used = values > values.max() * 1e-8
    whiten = vectors[:, used] / np.sqrt(values[used])
    features = similarity @ whiten
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    # each language weighs the same, whatever its share of the sample
    share = targets > 0
    weight = (share / share.sum(axis=0)).sum(axis=1, keepdims=True) * len(labels) / len(languages)
    solved = np.linalg.solve(features.T @ (weight * features) + ridge * len(labels) * np.eye(features.shape[1]) / 100, features.T @ (weight * targets))
    return Model(languages, (chosen.T @ (whiten @ solved)).astype(np.float32))


def _packed_ngrams(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        found = []
        for text in batch:
            present = np.zeros(PLACES, np.uint8)
            mark_ngrams(text, present)
            found.append(np.packbits(present).tobytes())
        yield pd.Series(found, dtype=object)


def _in_turn(rows: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each language by the hashes of their ids, numbered by ``turn``.

    Of a language with many ids only the lowest hashes are ranked, about twice as many as asked
    for, so the task that ranks a common language has no more to do in a larger corpus.
    """
    order, enough = F.xxhash64("id"), 2 * most + 100
    # Each listed language has thousands of ids, so the list is short.
    common = rows.groupBy("lang").agg(F.approx_count_distinct("id").alias("ids")).where(F.col("ids") > enough)
    share = order.cast("double") / 2.0**64 + 0.5
    low = rows.join(F.broadcast(common), "lang", "left").where(F.col("ids").isNull() | (share * F.col("ids") <= enough))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(order, "id"))
    return low.select("id", "lang", turn.alias("turn")).where(F.col("turn") <= most)


def train(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = TRAINING_TEXTS) -> Model | None:
    """Fit on at most ``most`` of the rows for which ``learn`` holds, or None if none will do.

    Rows without a language or text are passed over. The sample follows the ids' hashes and
    takes languages in turn, so rare ones are learned too. Only fixed-size presence vectors
    reach the driver, never texts.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang"), learn.alias("learn"))
    rows = rows.where("learn and lang is not null and text is not null")
    sample = _in_turn(rows.select("id", "lang"), most).orderBy("turn", "lang").limit(most)
    ngrams = F.pandas_udf(_packed_ngrams, "binary")
    found = rows.join(F.broadcast(sample.select("id", "turn")), "id").select("turn", "lang", ngrams("text").alias("present")).orderBy("turn", "lang").limit(most).toPandas()
    if found.empty:
        return None
    return fit(np.stack([np.frombuffer(x, np.uint8) for x in found["present"]]), found["lang"].tolist())


def predict(text: Column, model: Model | None) -> Column:
    """A struct of ``lang`` and ``score``. Null texts and texts without a letter get ``und`` and 0."""

    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            langs, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            known = [i for i, text in enumerate(batch) if model and has_letter(text)]
            for start in range(0, len(known), 128):
                rows = known[start : start + 128]
                present = np.zeros((len(rows), PLACES), np.float32)
                for row, i in zip(present, rows, strict=True):
                    mark_ngrams(batch.iloc[i], row)
                found = model.scores(present)
                langs[rows] = np.array(model.languages, object)[found.argmax(axis=1)]
                scores[rows] = found.max(axis=1)
            yield pd.DataFrame({"lang": langs, "score": scores})

    return F.pandas_udf(predicted, "lang string, score double")(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by the checksum of their id."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % 4 == 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, ~held_out())
    found = docs.select("doc_id", held_out().alias("held_out"), predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
