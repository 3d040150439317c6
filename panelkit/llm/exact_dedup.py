"""Exact de-duplication of whole texts by Grace hashing with spill files.

Texts are the same if they are identical after each run of ASCII white space is replaced by one
space. A table of distinct texts is built twice: in each map task, so that a text copied any
number of times leaves the task once, and after a shuffle by the text's hash. A table that would
grow past its memory limit is cut into spill files by further bits of the hash, and each file is
worked through the same way, until every bucket's distinct texts fit.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.schema import table_path

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
# Bytes of distinct text that one table holds before it spills.
TABLE_BYTES = 32 << 20
# Each level of spilling uses this many bits of the hash, for as many files.
FAN_BITS = 4
HASH_BITS = 64
OUTPUT_ROWS = 4096

# A record is (hash, text, smallest id, number of documents).
Record = tuple[int, str, int | None, int]


class TextTable:
    """Open-addressing hash table of distinct texts; equal hashes are settled by the texts."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.records: list[list] = []
        self.n_bytes = 0

    def _slot(self, key: int, text: str) -> int:
        """The slot that holds ``text``, or else the free one where it belongs."""
        mask = len(self.slots) - 1
        at = key & mask
        while (index := self.slots[at]) >= 0:
            record = self.records[index]
            if record[0] == key and record[1] == text:
                break
            at = (at + 1) & mask
        return at

    def add(self, key: int, text: str, first: int | None, count: int) -> None:
        at = self._slot(key, text)
        if self.slots[at] >= 0:
            record = self.records[self.slots[at]]
            record[2] = min((x for x in (record[2], first) if x is not None), default=None)
            record[3] += count
            return
        self.slots[at] = len(self.records)
        self.records.append([key, text, first, count])
        self.n_bytes += len(text) + 100
        if 2 * len(self.records) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for index, record in enumerate(self.records):
                self.slots[self._slot(record[0], record[1])] = index


def _reread(file) -> Iterator[Record]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def distinct_records(records: Iterable[Record], table_bytes: int = TABLE_BYTES, used_bits: int = 0) -> Iterator[Record]:
    """Merge records of the same text, holding at most about ``table_bytes`` of text at a time."""
    records = iter(records)
    table = TextTable()
    for record in records:
        table.add(*record)
        # Texts whose whole hashes agree can't be parted further and stay in one table.
        if table.n_bytes > table_bytes and used_bits < HASH_BITS:
            break
    else:
        yield from map(tuple, table.records)
        return
    files = [tempfile.TemporaryFile() for _ in range(1 << FAN_BITS)]
    for part in (table.records, records):
        for record in part:
            # The low bits choose a slot, the high ones a file.
            bucket = record[0] >> (HASH_BITS - FAN_BITS - used_bits) & (len(files) - 1)
            pickle.dump(tuple(record), files[bucket], pickle.HIGHEST_PROTOCOL)
    del table
    for file in files:
        with file:
            yield from distinct_records(_reread(file), table_bytes, used_bits + FAN_BITS)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            yield from zip(*(rows.column(c).to_pylist() for c in ("key", "text", "first", "count")))


def _in_rows(records: Iterator[Record]) -> Iterator[list[Record]]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record[1])
        if len(rows) >= OUTPUT_ROWS or size > TABLE_BYTES // 4:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _merged(table_bytes: int):
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_rows(distinct_records(_records(batches), table_bytes)):
            key, text, first, count = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(text, pa.string()), pa.array(first, pa.int64()), pa.array(count, pa.int64())],
                ["key", "text", "first", "count"],
            )

    return merged


def _groups(table_bytes: int):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_rows(distinct_records(_records(batches), table_bytes)):
            digest = [hashlib.sha256(r[1].encode()).digest() for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest, pa.binary()), pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.int64())],
                ["digest", "keep_id", "group_size"],
            )

    return groups


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``digest, keep_id, group_size`` for every distinct text: its SHA-256, the smallest id that
    has it (null if none has an id) and the number of documents with it."""
    text = normalised(F.col(text_col))
    records = docs.select(text.alias("text"), F.col(id_col).cast("long").alias("first"))
    records = records.select(F.xxhash64("text").alias("key"), "text", "first", F.lit(1).cast("long").alias("count"))
    schema = "key bigint, text string, first bigint, count bigint"
    partial = records.mapInArrow(_merged(table_bytes), schema)
    return partial.repartition("key").mapInArrow(_groups(table_bytes), "digest binary, keep_id bigint, group_size bigint")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the document with the smallest id stays. Null and empty texts are equal. A row
    with a null id stays only where no row of its group has an id. Rows that repeat an id and its
    text are all marked as staying, since the id names one document. Other columns are ignored.
    """
    digest = F.unhex(F.sha2(normalised(F.col(text_col)), 256))
    rows = docs.select(F.col(id_col).alias("id"), digest.alias("digest"))
    groups = text_groups(docs, id_col, text_col, table_bytes)
    return rows.join(groups, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each distinct text, with all columns of ``docs``: that with the smallest id.

    Null and empty texts are equal. A row with a null id stays only where no row of its group has
    an id. Of rows that repeat an id and its text one stays; an id's other texts are judged on
    their own. ``docs`` is read twice, so it should be a stored table.
    """
    # The join and the removal of repeated rows use the same keys, so texts are moved once.
    keys = ["digest", "no_id", "id"]

    def keyed(row_id: Column) -> list[Column]:
        return [row_id.isNull().alias("no_id"), F.coalesce(row_id.cast("long"), F.lit(0)).alias("id")]

    digest = F.unhex(F.sha2(normalised(F.col(text_col)), 256))
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"), *keyed(F.col(id_col)))
    staying = text_groups(docs, id_col, text_col).select("digest", *keyed(F.col("keep_id")))
    return rows.join(staying, keys, "left_semi").dropDuplicates(keys).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of an earlier one, so that each text is kept once."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
