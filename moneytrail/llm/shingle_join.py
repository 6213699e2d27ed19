"""Documents that share most of their word shingles, linked into components without loss.

The join follows the idea of a token-group matrix. Similar documents form groups; a group's
token union bounds how much any document can share with its members, and only groups whose
bound reaches the threshold are opened and compared exactly.

1. Documents with equal sets collapse into one.
2. Shingles get a global order, rare ones first. Two linked documents must share one of the
   first few shingles of their sets, so only those enter the matrix.
3. A document joins the group of the most widely shared of these. Large groups are split.
4. A document queries the other groups that hold one of its first shingles. Where very many
   query a group, its members meet them in several parts.
5. Counts of shingles in 256 classes rule out most dissimilar rows at 256 bytes a document.
6. What is left meets with full sets, group by group. Each group reports who is connected,
   not every pair.

No step drops or samples anything: each filter removes only pairs that can't reach the
threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.grouped import least_reachable, whole_groups
from moneytrail.llm.shingles import shingle_sets
from moneytrail.operators.components import components
from moneytrail.sources.workspace import new_run_folder

#: Shingles fall into this many buckets (as bits) whose loads give the global order.
LOAD_BITS = 18
CLASSES = 256
#: Ids fall into so many buckets at most when a list of them is sent to all tasks.
ID_BUCKETS = 1 << 20
#: About so many members and queries of a group meet in one place.
GROUP_ROWS = 512
QUERY_ROWS = 2_048
_ROWS = 1_000


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def bucket_ranks(docs: DataFrame, k: int) -> np.ndarray:
    """The place of each shingle bucket in order of how many distinct shingles of all documents fall into it.

    A shingle that very many documents share lifts its bucket far above the others. The
    table's size is fixed, so any corpus may be ranked on the driver and sent to all tasks.
    """
    size = 1 << LOAD_BITS

    def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in _batches(batches):
            sets = shingle_sets(batch["text"], k)
            total += np.bincount(np.concatenate([*sets, np.empty(0, np.uint64)]) >> np.uint64(64 - LOAD_BITS), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "load"])

    found = docs.select("text").mapInArrow(loads, "bucket int, load long").groupBy("bucket").agg(F.sum("load").alias("load")).toArrow()
    total = np.zeros(size, np.int64)
    total[found["bucket"].to_numpy()] = found["load"].to_numpy()
    ranks = np.empty(size, np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(size, dtype=np.uint64)
    return ranks


def _ordered(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The set with its shingles renamed so that their numeric order is the global one."""
    low = np.uint64(64 - LOAD_BITS)
    return np.sort(ranks[shingles >> low] << low | shingles & np.uint64((1 << (64 - LOAD_BITS)) - 1))


def _signatures(docs: DataFrame, k: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """``id``, ``n`` (set size), ``digest``, ``first`` (shingles that a linked set may share) and ``classes``."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            sets = [_ordered(s, ranks) for s in shingle_sets(batch["text"], k)]
            sizes = np.array([len(s) for s in sets])
            kept = sizes - -(-percent * sizes // 100) + (sizes > 0)
            first = [s[:n] for s, n in zip(sets, kept, strict=True)]
            offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate([*first, np.empty(0, np.uint64)]).view(np.int64))
            classes = [np.minimum(np.bincount(s % np.uint64(CLASSES), minlength=CLASSES), 255).astype(np.uint8).tobytes() for s in sets]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(classes, pa.binary())], ["id", "n", "digest", "first", "classes"])

    return docs.mapInArrow(signed, "id long, n long, digest binary, first array<long>, classes binary")


def _memberships(distinct: DataFrame, percent: int, folder: str) -> DataFrame:
    """Which documents meet in which groups: ``group``, ``id``, ``member``.

    A document is a member of one group and a query to others. Of two groups that would query
    each other, the one with the smaller key does. A group with many queries returns as several,
    each with all members and a part of the queries, so none outgrows a task.
    """
    spark = distinct.sparkSession
    shingles = distinct.select("id", "n", F.explode("first").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("held_by")).where("held_by > 1")
    shingles.join(shared, "shingle").write.parquet(f"{folder}/shared")
    rows = spark.read.parquet(f"{folder}/shared")

    widest = rows.groupBy("id").agg(F.max(F.struct("held_by", "shingle")).alias("widest"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("widest.held_by") / GROUP_ROWS))
    own = widest.select("id", F.xxhash64("widest.shingle", part).alias("group"))
    rows.join(own, "id").select("id", "n", "shingle", "group").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    matrix = placed.groupBy("shingle", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    near = (F.col("most") * 100 >= F.col("n") * percent) & (F.col("n") * 100 >= F.col("least") * percent)
    queries = placed.withColumnRenamed("group", "own").join(matrix, "shingle").where(near & (F.col("group") > F.col("own"))).select("group", "id").distinct()
    queries.write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")

    parts = queries.groupBy("group").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("parts"))
    asking = queries.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id", "group"), F.col("parts")))
    holding = own.join(parts, "group", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    met = asking.select("group", "part", "id", F.lit(False).alias("member")).unionByName(holding.select("group", "part", "id", F.lit(True).alias("member")))
    return met.select(F.xxhash64("group", "part").alias("group"), "id", "member")


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group", F.col("member").desc())


def _plausible(rows: DataFrame, percent: int) -> DataFrame:
    """Rows of a group that may be linked with some member, judged by their class counts.

    The counts' total difference is at most the number of shingles that only one set has.
    """

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "group"):
            size = table["n"].to_numpy()
            members = table["member"].to_numpy()
            counts = np.frombuffer(b"".join(table["classes"].to_pylist()), np.uint8).reshape(-1, CLASSES).astype(np.int16)
            keep = np.zeros(len(size), bool)
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                if high - low < 2:
                    continue
                m = int(members[low:high].sum())  # members come first
                for start in range(low, high, 32):
                    end = min(start + 32, high)
                    apart = np.abs(counts[start:end, None] - counts[None, low : low + m]).sum(axis=2, dtype=np.int64)
                    near = apart * (100 + percent) <= (size[start:end, None] + size[None, low : low + m]) * (100 - percent)
                    inner = np.arange(start, min(end, low + m))
                    near[inner - start, inner - low] = False
                    keep[start:end] |= near.any(axis=1)
                    keep[low : low + m] |= near.any(axis=0)
            if keep.any():
                yield pa.RecordBatch.from_arrays([table[c].combine_chunks().filter(pa.array(keep)) for c in ("group", "id", "member")], ["group", "id", "member"])

    return _by_group(rows).mapInArrow(passed, "group long, id long, member boolean")


def _overlaps(sets: list[np.ndarray], members: int, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that the union bound leaves open, and what each shares with each member."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.bincount(column[row < members], minlength=column.max() + 1)
    # a member is bounded by what the others hold
    matched = holders[column] > (row < members)
    opened = np.flatnonzero(np.bincount(row[matched], minlength=len(sets)) >= need)
    useful = np.isin(row, opened) | (row < members)
    useful &= np.bincount(column[useful], minlength=len(holders))[column] > 1
    row, column = row[useful], np.unique(column[useful], return_inverse=True)[1]
    common = np.zeros((len(opened), members), np.float32)
    place = np.full(len(sets), -1)
    place[opened] = np.arange(len(opened))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4_096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        r, c = row[low:high], column[low:high] - start
        held = np.zeros((members, width), np.float32)
        held[r[r < members], c[r < members]] = 1
        asked = np.zeros((len(opened), width), np.float32)
        is_open = place[r] >= 0
        asked[place[r[is_open]], c[is_open]] = 1
        common += asked @ held.T
    return opened, common


def _connected(rows: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b`` for each row of a group that is linked: itself and the smallest id it reaches there."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "group"):
            ids, member, data = table["id"].to_numpy(), table["member"].to_numpy(), table["shingles"]
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                members = int(member[low:high].sum())
                if high - low < 2 or not members:
                    continue
                sets = [np.frombuffer(x, np.uint64) for x in data.slice(low, high - low).to_pylist()]
                size = np.array([len(s) for s in sets])
                opened, common = _overlaps(sets, members, -(-size * percent // 100))
                close = common * 100 >= percent * (size[opened, None] + size[None, :members] - common)
                linked = np.zeros((high - low, high - low), bool)
                linked[opened, :members] = close
                linked[np.arange(members), np.arange(members)] = False
                own = ids[low:high]
                least = least_reachable(own, linked)
                found.append((own[least != own], least[least != own]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    return _by_group(rows).mapInArrow(compared, "a long, b long")


def _with_sets(docs: DataFrame, k: int, places: DataFrame) -> DataFrame:
    """``places`` (group, id, member) with the full sets of their documents."""
    # The buckets of wanted ids are few enough to send everywhere; other texts aren't shuffled.
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("bucket")
    wanted = places.select(bucket).distinct()
    docs = docs.select("*", bucket).join(F.broadcast(wanted), "bucket", "left_semi").drop("bucket")
    per_document = places.groupBy("id").agg(F.collect_list(F.struct("group", "member")).alias("places"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            for places, id_, shingles in zip(batch["places"].to_pylist(), batch["id"], shingle_sets(batch["text"], k), strict=True):
                n, data = len(places), shingles.tobytes()
                for start in range(0, n, 64):
                    some = places[start : start + 64]
                    yield pa.RecordBatch.from_arrays([pa.array([p["group"] for p in some]), pa.array([id_.as_py()] * len(some)), pa.array([p["member"] for p in some]), pa.array([data] * len(some), pa.binary())], ["group", "id", "member", "shingles"])

    return docs.join(per_document, "id").mapInArrow(spread, "group long, id long, member boolean, shingles binary")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """A row per row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents are linked when the intersection of their sets of ``k``-word shingles is at least
    ``percent`` percent of their union. ``component_id`` is the smallest id reachable by links,
    the document's own included. Texts without words, null ones included, have no shingles and
    no links. Ids are whole numbers; rows that repeat one count as one document, and a row
    without an id can't be linked: its component is null. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "shingle-join")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    _signatures(texts, k, percent, bucket_ranks(texts, k)).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    first = signed.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("same_as"))
    distinct = signed.join(first.select(F.col("same_as").alias("id"), "digest"), ["id", "digest"], "left_semi")
    candidates = _memberships(distinct, percent, folder).join(distinct.select("id", "n", "classes"), "id")
    _plausible(candidates, percent).write.parquet(f"{folder}/plausible")
    met = _with_sets(texts, k, spark.read.parquet(f"{folder}/plausible"))
    roots = components(_connected(met, percent)).select(F.col("node").alias("same_as"), "root")

    own = F.when(F.col("id").isNotNull(), F.coalesce("root", "same_as", "id"))
    placed = signed.select("id", "n", "digest").join(first, "digest", "left").join(roots, "same_as", "left")
    return placed.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles agree to 85 percent."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"), k=4, percent=85)
