"""Phrases whose words keep company far more often than chance would have it.

Frequent phrases are mined as relations of occurrences (text, place, phrase), one row per text
with its occurrences in order. Two occurrences at adjacent places of a piece of text merge into
one that is a word longer. These are counted in groups, and only frequent groups go on to the
next length, since no part of a frequent phrase is rarer than the phrase.

Phrases are known by a hashed key until the last step, and frequent keys by their bit in a table
of fixed size. Both can only let a phrase too many through, never lose one: the last step counts
the phrases that came through by their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.llm.grouped import whole_groups
from moneytrail.llm.shingles import mix
from moneytrail.sources.workspace import new_run_folder

LONGEST = 5
LEAST = 100
TOP = 2_000
#: A phrase is dropped for a longer one that is found at least this percentage as often.
HELD_PERCENT = 100
UNKNOWN = "und"

#: Bits of the table of frequent keys: 16 MB.
SLOT_BITS = 27
#: Counts are added up in 2 ** BUCKET_BITS buckets. A key is known there by the ITEM_BITS that follow.
BUCKET_BITS, ITEM_BITS = 14, 32
#: Bytes of text, and phrases to count, that a task handles at once.
TEXT_BYTES = 4_000_000
PHRASES = 1_000_000

_LETTER, _SPACE, _BORDER = 0, 1, 2
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BORDER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Occurrences:
    """Phrases of one length in some texts, by text and place. A piece's words have adjacent places."""

    text: np.ndarray
    place: np.ndarray
    key: np.ndarray

    def at(self, rows: np.ndarray) -> Occurrences:
        return Occurrences(self.text[rows], self.place[rows], self.key[rows])

    def longer(self) -> tuple[Occurrences, np.ndarray]:
        """Phrases a word longer, from two at adjacent places, and the rows where they begin."""
        rows = np.flatnonzero((self.text[1:] == self.text[:-1]) & (self.place[1:] == self.place[:-1] + 1))
        key = mix(self.key[rows] * np.uint64(3) + self.key[rows + 1])
        return Occurrences(self.text[rows], self.place[rows], key), rows


def read_words(texts: pa.Array, languages: pa.Array) -> tuple[Occurrences, pa.Array]:
    """Every word of some texts without nulls, A-Z in lower case; a word's key depends on the language."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    limits = offsets - offsets[0]
    # A space between texts keeps their words apart.
    raw = np.insert(raw, limits[1:], 32)
    ends_of_texts = limits[1:] + np.arange(1, len(texts) + 1)
    kind = _KIND[raw]
    letter = kind == _LETTER
    edges = np.diff(letter.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text = np.searchsorted(ends_of_texts, starts, "right").astype(np.int32)
    borders = np.cumsum(kind == _BORDER, dtype=np.int32)[starts]
    before = np.searchsorted(text, np.arange(len(texts)))  # words before each text
    new_piece = np.diff(borders, prepend=0) > 0
    place = np.arange(len(starts)) - before[text] + np.cumsum(new_piece)
    word_offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(word_offsets), pa.py_buffer(_LOWER[raw[letter]]))
    return Occurrences(text, place.astype(np.int32), mix(_hashes(words) + _hashes(languages)[text])), words


def _hashes(values: pa.Array) -> np.ndarray:
    coded = values.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return known[coded.indices.to_numpy()] if len(values) else np.empty(0, np.uint64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts and languages without nulls, in parts of about ``TEXT_BYTES``, one text at least."""
    for batch in batches:
        texts, languages = batch["text"].fill_null(""), batch["lang"].fill_null(UNKNOWN)
        reached = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            base = reached[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(reached, base + TEXT_BYTES, "right")))
            yield texts.slice(start, end - start), languages.slice(start, end - start)
            start = end


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    for texts, languages in _parts(batches):
        yield read_words(texts, languages)[0]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    """Phrases a word longer than those of a stored relation."""
    for batch in batches:
        steps, keys = batch["steps"], batch["phrases"].flatten()
        text = np.repeat(np.arange(len(batch), dtype=np.int32), steps.value_lengths().to_numpy())
        yield Occurrences(text, np.cumsum(steps.flatten().to_numpy()), keys.to_numpy().view(np.uint64)).longer()[0]


Read = Callable[[Iterator[pa.RecordBatch]], Iterator[Occurrences]]


def _tally(source: DataFrame, items: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]], kind: str, least: int) -> DataFrame:
    """Adds up tables of ``bucket``, ``item`` and ``n``, and returns items found ``least`` times or more.

    A task adds up its own items and sends each bucket one list of them, so a common item
    costs no more than a rare one, and billions of counts don't travel as single rows.
    """

    def total(tables: list[pa.Table], least: int = 1) -> pa.Table:
        found = pa.concat_tables(tables).group_by(["bucket", "item"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["bucket", "item", "n"])
        return found.filter(pc.greater_equal(found["n"], least)).sort_by("bucket").combine_chunks()

    def listed(tables: list[pa.Table]) -> pa.RecordBatch:
        found = total(tables)
        buckets = found["bucket"].to_numpy()
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        offsets = pa.array(np.append(first, len(found)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.concat_arrays(found[c].chunks) if len(found) else pa.array([], found[c].type)) for c in ("item", "n")]
        return pa.RecordBatch.from_arrays([pa.array(buckets[first], pa.int32()), *lists], ["bucket", "items", "counts"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for table in items(batches):
            waiting.append(table)
            if sum(map(len, waiting)) >= PHRASES:
                yield listed(waiting)
                waiting = []
        if waiting:
            yield listed(waiting)

    def received(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "bucket"):
            lists = table["items"].combine_chunks()
            buckets = np.repeat(table["bucket"].to_numpy(), pc.list_value_length(lists).to_numpy())
            each = pa.table({"bucket": buckets, "item": pc.list_flatten(lists), "n": pc.list_flatten(table["counts"].combine_chunks())})
            yield from total([each], least).to_batches()

    lists = source.mapInArrow(sent, f"bucket int, items array<{kind}>, counts array<long>")
    return lists.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(received, f"bucket int, item {kind}, n long")


def _frequent_keys(source: DataFrame, read: Read, least: int) -> DataFrame:
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for found in read(batches):
            bucket = (found.key >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            item = (found.key >> np.uint64(64 - BUCKET_BITS - ITEM_BITS)).astype(np.uint32).view(np.int32)
            yield pa.table({"bucket": bucket, "item": item, "n": np.ones(len(item), np.int64)})

    return _tally(source, items, "int", least)


def _is_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - SLOT_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _add_to(table: np.ndarray, keys: DataFrame) -> bool:
    """Set the bits of some keys; at most one number per 64 slots reaches the driver."""
    rest = SLOT_BITS - BUCKET_BITS
    slot = F.shiftleft("bucket", rest) + F.shiftrightunsigned("item", ITEM_BITS - rest)
    bit = F.expr("shiftleft(1L, slot % 64)")
    found = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return len(found) > 0


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Phrases of up to ``longest`` words found ``least`` times or more in a language: ``lang``, ``phrase``, ``words``, ``n``.

    A row with 0 words holds the number of all words of the language. Texts are split into
    pieces at ``.,;:!?`` and line breaks, and those into words at spaces and tabs; a phrase
    lies within a piece. Overlapping occurrences all count. A null text is empty, a null language
    ``und``; repeated rows count again and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "occurrences")
    texts = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang"))
    table = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    source, read = texts, _words
    for length in range(1, longest + 1):
        if not _add_to(table, _frequent_keys(source, read, least)) or length == longest:
            break
        _write_frequent(source, read, spark.sparkContext.broadcast(table.copy()), f"{folder}/{length}")
        source, read = spark.read.parquet(f"{folder}/{length}"), _merged
    return _counted_by_words(texts, spark.sparkContext.broadcast(table), longest, least)


def _write_frequent(source: DataFrame, read: Read, frequent, path: str) -> None:
    """Store the occurrences of frequent phrases in order, a row per text that has any.

    ``steps`` holds the distance of each from the one before, ``phrases`` their keys.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in read(batches):
            found = found.at(_is_in(frequent.value, found.key))
            first = np.flatnonzero(np.diff(found.text, prepend=-1))
            offsets = pa.array(np.append(first, len(found.text)), pa.int32())
            steps = np.diff(found.place, prepend=0).astype(np.int32)
            steps[first] = 0
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (steps, found.key.view(np.int64))]
            yield pa.RecordBatch.from_arrays(lists, ["steps", "phrases"])

    source.mapInArrow(kept, "steps array<int>, phrases array<long>").write.parquet(path)


def _counted_by_words(texts: DataFrame, frequent, longest: int, least: int) -> DataFrame:
    """Exact counts of the phrases whose keys are frequent."""

    def grouped(languages: pa.Array, phrases: pa.Array) -> pa.Table:
        # No phrase has a line break, so one can end it.
        found = pa.table({"item": pc.binary_join_element_wise(phrases, languages.cast(phrases.type), pa.scalar("\n", phrases.type))})
        found = found.group_by("item", use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        bucket = _hashes(found["item"].combine_chunks()) >> np.uint64(64 - BUCKET_BITS)
        return pa.table({"bucket": bucket.astype(np.int32), "item": found["item"].cast(pa.string()), "n": found["count_all"]})

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for part, languages in _parts(batches):
            found, words = read_words(part, languages)
            yield grouped(languages.take(pa.array(found.text)), pa.repeat(pa.scalar("", words.type), len(words)))
            first = np.arange(len(words))
            for length in range(1, longest + 1):
                known = _is_in(frequent.value, found.key)
                found, first = found.at(known), first[known]
                parts = [words.take(pa.array(first + i)) for i in range(length)]
                yield grouped(languages.take(pa.array(found.text)), pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type)))
                found, rows = found.longer()
                first = first[rows]

    phrase = F.call_function("substring_index", "item", F.lit("\n"), F.lit(1))
    found = _tally(texts, items, "string", 1).select(phrase.alias("phrase"), "item", "n")
    length = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    found = found.select(F.expr("substring(item, length(phrase) + 2)").alias("lang"), "phrase", length.alias("words"), "n")
    return found.where((F.col("n") >= least) | (F.col("words") == 0))


def _first_words(phrase: str, n: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def _last_words(phrase: str, n: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), -n)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, longest: int = LONGEST, top: int = TOP, held_percent: int = HELD_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase found ``a`` times, cut in two parts found ``l`` and ``r`` times, scores
    ``1000 * a * n / (l * r)`` rounded down, ``n`` being all words of the language; its weakest cut
    counts, the first of equal ones. A phrase goes if a longer one holds it almost as often as it
    occurs (``held_percent``). Higher scores rank first, then commoner phrases, then by bytes.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "phrases")
    frequent_phrases(docs, text_col, lang_col, least, longest).write.parquet(path)
    counted = spark.read.parquet(path)
    phrases, totals = counted.where("words > 0"), counted.where("words = 0").select("lang", F.col("n").alias("all_words"))
    found = phrases.where("words > 1").withColumnRenamed("n", "a")

    def part(name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    cut = F.col("cut")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"l_part": _first_words("phrase", cut), "r_part": _last_words("phrase", F.col("words") - cut)})
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    big = {name: f"cast({name} as decimal(18, 0))" for name in ("a", "l", "r", "all_words")}
    score = F.expr(f"({big['a']} * {big['all_words']} * 1000) div ({big['l']} * {big['r']})")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "all_words")).alias("w"))

    # A phrase held by one several words longer is held as often by one that is a word longer.
    parts = F.array(_first_words("phrase", F.col("words") - 1), _last_words("phrase", F.col("words") - 1))
    holders = found.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    free = weakest.join(holders, ["lang", "phrase"], "left").where(F.col("held").isNull() | (100 * F.col("held") < held_percent * F.col("w.a")))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    listed = free.select("lang", "phrase", "w.*").withColumn("rank", rank).where(F.col("rank") <= top)
    return listed.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of all documents, by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
