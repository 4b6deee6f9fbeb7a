"""Rewrites texts for fill-in-the-middle training: a span is cut out and moved to the end.

Texts are cut between units (a word with the white space before it, or white space that ends the text).
All texts of a batch lie end to end in blocks of ``BLOCK`` bytes, and two Fenwick trees hold how many units
end and how many characters start in each block. A cut after so many units is found by descending the
tree to its block and counting on inside that block alone, for all texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playlog.llm.words import text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 256
ADDED = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


class FenwickTree:
    """Sums over the first blocks, and the block in which a running sum is reached."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        self.tree = np.concatenate([[0], counts]).astype(np.int64)
        step = 1
        while step <= self.size:
            at = np.arange(2 * step, self.size + 1, 2 * step)
            self.tree[at] += self.tree[at - step]
            step *= 2

    def before(self, block: np.ndarray) -> np.ndarray:
        """The sum over all blocks before each of ``block``."""
        at, total = block.copy(), np.zeros(len(block), np.int64)
        while at.any():
            total += self.tree[at]
            at &= at - 1
        return total

    def find(self, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block in which the sum reaches ``count`` (1 or more), and what is left to count there."""
        at, left = np.zeros(len(count), np.int64), count.copy()
        for step in (1 << b for b in reversed(range(self.size.bit_length()))):
            further = at + step
            ok = further <= self.size
            ok[ok] = self.tree[further[ok]] < left[ok]
            left[ok] -= self.tree[further[ok]]
            at[ok] = further[ok]
        return at, left


class UnitIndex:
    """Where units end and how many characters lie before a place, over texts that lie end to end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        solid = (data != 32) & ((data < 9) | (data > 13))
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
        room = -len(data) % BLOCK
        self.ends = np.pad(ends, (0, room)).reshape(-1, BLOCK)
        self.heads = np.pad((data & 0xC0) != 0x80, (0, room)).reshape(-1, BLOCK)
        self.units, self.chars = FenwickTree(self.ends.sum(axis=1)), FenwickTree(self.heads.sum(axis=1))

    def _before(self, tree: FenwickTree, marks: np.ndarray, place: np.ndarray) -> np.ndarray:
        block, inside = place // BLOCK, place % BLOCK
        total, some = tree.before(block), np.flatnonzero(inside)
        total[some] += (marks[block[some]] & (np.arange(BLOCK) < inside[some, None])).sum(axis=1)
        return total

    def units_before(self, place: np.ndarray) -> np.ndarray:
        return self._before(self.units, self.ends, place)

    def chars_before(self, place: np.ndarray) -> np.ndarray:
        return self._before(self.chars, self.heads, place)

    def end_of(self, unit: np.ndarray) -> np.ndarray:
        """The place after the ``unit``-th unit of all texts (1 or more)."""
        block, left = self.units.find(unit)
        return block * BLOCK + (np.cumsum(self.ends[block], axis=1, dtype=np.int16) >= left[:, None]).argmax(axis=1) + 1


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with ``output``, the text as it is trained on, and how it was made.

    ``percent`` of the texts are cut in three at two drawn units. Of these, ``suffix_first`` percent take the
    form ``spm`` (suffix, prefix, middle), the others ``psm``; a marker leads each piece. Texts that are empty, null or
    hold a marker already stay ``plain``. ``n_units`` counts units; ``prefix_chars`` and ``middle_chars`` give the
    pieces' length in characters, null for plain texts. Equal rows have equal outputs, and rows without an id share their
    draws. All columns stay, but for ones with the names of the added columns.
    """
    rows = docs.drop(*ADDED)
    schema = StructType([*rows.schema.fields, StructField("n_units", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType())])
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
            index, text = UnitIndex(data, offsets), data.tobytes()
            before = index.units_before(offsets)
            n = np.diff(before)
            drawn = np.array([draws(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
            whole = [text[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            marked = np.array([not t or p in t or s in t or m in t for t in whole], bool)
            moved = np.flatnonzero(~marked & (drawn[:, 2] % 100 < percent))
            units = np.sort(drawn[moved, :2] % (n[moved, None] + 1), axis=1)
            places = np.repeat(offsets[moved, None], 2, axis=1)
            some = units > 0
            places[some] = index.end_of((before[moved, None] + units)[some])
            chars = np.diff(index.chars_before(np.column_stack([offsets[moved], places]).ravel()).reshape(-1, 3), axis=1)
            form, lengths = ["plain"] * len(whole), np.zeros((len(whole), 2), np.int64)
            lengths[moved] = chars
            for i, (a, b), spm in zip(moved.tolist(), (places - offsets[moved, None]).tolist(), (drawn[moved, 3] % 100 < suffix_first).tolist()):
                t = whole[i]
                form[i] = "spm" if spm else "psm"
                whole[i] = b"".join((s, t[b:], p, t[:a], m, t[a:b]) if spm else (p, t[:a], s, t[b:], m, t[a:b]))
            plain = np.ones(len(whole), bool)
            plain[moved] = False
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n), pa.array(form), pa.array(lengths[:, 0], mask=plain), pa.array(lengths[:, 1], mask=plain),
                 pa.array(whole, pa.binary()).cast(pa.string())], names=[*batch.schema.names, *ADDED])

    return rows.mapInArrow(cut, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from; a null text comes back empty."""
    p, s, m = F.lit(PREFIX), F.lit(SUFFIX), F.lit(MIDDLE)

    def part(text: Column, mark: Column, n: int) -> Column:
        return F.split_part(text, mark, F.lit(n))

    head, middle = part(output, m, 1), part(output, m, 2)
    psm = F.concat(part(part(head, s, 1), p, 2), middle, part(head, s, 2))
    spm = F.concat(part(head, p, 2), middle, part(part(head, p, 1), s, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut, with checksums of the rewritten text and of the text restored from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
