"""Token ids in binary files that can be read in part.

A file holds the ids of many documents as independent zstandard frames, each with a checksum,
of whole documents up to about ``FRAME`` bytes. Then follow an index frame, with the id and
length of every document, and a seek table in a skippable frame, so that ordinary zstandard
readers can unpack the file too. All integers are little-endian; token ids have 32 bits.

Seek table: per frame its packed and unpacked size and the number of its documents (32 bits each),
then the number of frames and a closing mark. The last frame is the index.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.tables import stage
from playlog.llm.words import text_slices
from playlog.session import scratch_path

FRAME = 1 << 18
SKIPPABLE = 0x184D2A5E
CLOSING = 0x544F4B31
INDEX = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("tokens", "<i8")])
REMEMBERED = 120 << 20  # bytes that the words remembered by a worker may take
ENTRY = 250  # bytes of a remembered word beside its characters and ids
#: A space between two characters that are not white space: no token reaches over it.
SAFE = re.compile(r"(?<=\S)(?= \S)")
#: A space at either end of a text or beside other white space.
BESIDE = re.compile(r" (?:\s|\Z)|(?<!\S) ")
COMMON = [p for c in " \t\n\r" for p in (c + " ", " " + c)]
RARE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \t\n\r"]
#: Latin and Cyrillic letters, which all versions of Unicode call letters.
LETTER = "[A-Za-zÀ-ÖØ-öø-\u02af\u0400-\u0481\u048a-\u0527]"
MARK = r"[!-/:-@\[-`{-~]"
#: Letters and the marks behind them, once or on both sides of a line break. Byte-level pre-tokenization cuts between these parts only.
PLAIN = re.compile(f"({LETTER}+)({MARK}*)(?:(\n)({LETTER}+)({MARK}*))?")
#: How byte-level vocabularies write the bytes that have no visible character.
HIDDEN = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def _splits_at_spaces(text: str) -> bool:
    """Whether no space of the text stands at an end or beside other white space."""
    if any(c in text for c in RARE):
        return BESIDE.search(text) is None
    return not (text[:1] == " " or text[-1:] == " " or any(p in text for p in COMMON))


def spell_bytes(text: str) -> str:
    """``text`` in the characters that byte-level vocabularies write for its bytes."""
    return text if text.isascii() and text.isprintable() and " " not in text else text.encode().decode("latin-1").translate(HIDDEN)


def merge_parts(tokenizer) -> Callable[[str], list[int]] | None:
    """The ids of a part of a plain word, written by ``spell_bytes``.

    Such a part reaches the model uncut, so the model is asked directly, which is quicker. None if the tokenizer may
    treat these words in another way.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    first, model = tokenizer.pre_tokenizer, tokenizer.model
    # an added token with a mark before a letter never stands inside a plain word
    apart = all(re.search(MARK + LETTER, t.content) for t in tokenizer.get_added_tokens_decoder().values())
    if tokenizer.normalizer or not isinstance(first, ByteLevel) or not first.use_regex or first.add_prefix_space or not apart:
        return None
    return lambda part: [t.id for t in model.tokenize(part)]


@cache
def load_encoder(path: str) -> "Encoder":
    return Encoder(path)


class Encoder:
    """Token ids of texts from a byte-level BPE file, remembering the words seen before."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = merge_parts(self.tokenizer)
        self.spaced: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.held = 0
        alone = self._ids(["\n"])[0]
        self.line_break = alone[0] if len(alone) == 1 else None

    def _learn(self, units: set[str], table: dict[str, bytes], before: str = "") -> None:
        """Remember the ids of ``units``, each read after ``before``.

        Letters with marks behind them go straight to the model. Other units without inner white space are encoded as
        the lines of one text, which is quicker than one by one: a line break between them is a token of its own.
        """
        new, merge, space = [], self.merge, spell_bytes(before)
        for u in units:
            plain = PLAIN.fullmatch(u) if merge else None
            if plain:
                letters, *others = plain.groups()
                ids = merge(space + spell_bytes(letters))
                for part in filter(None, others):
                    ids += merge(spell_bytes(part))
                table[u] = struct.pack(f"<{len(ids)}I", *ids)
                self.held += 4 * len(ids)
            else:
                new.append((u, before + u))
        lines = [(u, t) for u, t in new if self.line_break is not None and t.split() == [t.removeprefix(" ")]]
        for lo in range(0, len(lines), 1000):
            part = lines[lo:lo + 1000]
            ids = np.array(self._ids(["\n".join([t for _, t in part])])[0], "<u4")
            ends = [*np.flatnonzero(ids == self.line_break).tolist(), len(ids)]
            data, begin = ids.tobytes(), 0
            for (u, _), end in zip(part, ends, strict=True):
                table[u] = data[4 * begin:4 * end]
                begin = end + 1
            self.held += 4 * len(ids)
        others = [(u, t) for u, t in new if u not in table]
        for lo in range(0, len(others), 10_000):
            part = others[lo:lo + 10_000]
            codes = self._ids([t for _, t in part])
            table.update(zip([u for u, _ in part], [struct.pack(f"<{len(c)}I", *c) for c in codes]))
            self.held += 4 * sum(map(len, codes))
        self.held += sum(map(len, units)) + ENTRY * len(units)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers, as if it were encoded whole.

        Most texts split at every space; those where white space meets a space split only where it is safe.
        """
        words = [t.split(" ") for t in texts]
        plain = [_splits_at_spaces(t) for t in texts]
        units = [ws[:1] if p else SAFE.split(t) for t, ws, p in zip(texts, words, plain)]
        if self.held > REMEMBERED:
            self.spaced.clear()
            self.known.clear()
            self.held = 0
        after = [ws[1:] if p else [] for ws, p in zip(words, plain)]
        self._learn(set().union(*after).difference(self.spaced), self.spaced, " ")
        self._learn(set().union(*units).difference(self.known), self.known)
        first, later = self.known.__getitem__, self.spaced.__getitem__
        return [b"".join([*map(first, us), *map(later, ws)]) for us, ws in zip(units, after)]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if path.startswith(("s3a://", "s3n://")):  # names that only Hadoop has for S3
        path = "s3" + path[3:]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, stream):
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.held, self.size, self.table, self.index = [], 0, [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if self.held and self.size + len(ids) > FRAME:
            self._frame(b"".join(self.held), len(self.held))
            self.held, self.size = [], 0
        self.held.append(ids)
        self.size += len(ids)
        self.index.append((doc_id or 0, doc_id is not None, len(ids) // 4))

    def _frame(self, data: bytes, documents: int) -> None:
        packed = self.packer.compress(data)
        self.stream.write(packed)
        self.table.append((len(packed), len(data), documents))

    def close(self) -> None:
        if self.held:
            self._frame(b"".join(self.held), len(self.held))
        self._frame(np.array(self.index, INDEX).tobytes(), len(self.index))
        body = b"".join(struct.pack("<III", *row) for row in self.table) + struct.pack("<II", len(self.table), CLOSING)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
        self.stream.close()


class TokenFile:
    """Reads the index of a file, then only the frames asked for. Damaged frames raise an error."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        frames, mark = struct.unpack("<II", self._at(size - 8, 8))
        if mark != CLOSING:
            raise ValueError("not a token file, or cut short")
        rows = np.frombuffer(self._at(size - 8 - 12 * frames, 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.table, self.begin = rows, np.concatenate([[0], np.cumsum(rows[:, 0])])
        self.index = np.frombuffer(self._frame(frames - 1), INDEX)
        self.first = np.concatenate([[0], np.cumsum(rows[:-1, 2])])

    def _at(self, begin: int, size: int) -> bytes:
        self.stream.seek(int(begin))
        return self.stream.read(int(size))

    def _frame(self, i: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._at(self.begin[i], self.table[i, 0]), max_output_size=int(self.table[i, 1]))

    def documents(self, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Place in the file and ids of all documents, or of those where ``wanted`` is true."""
        for i, (lo, hi) in enumerate(zip(self.first[:-1], self.first[1:])):
            if wanted is None or wanted[lo:hi].any():
                ids = np.frombuffer(self._frame(i), "<u4")
                cuts = np.concatenate([[0], np.cumsum(self.index["tokens"][lo:hi])])
                for d in range(hi - lo):
                    if wanted is None or wanted[lo + d]:
                        yield int(lo + d), ids[cuts[d]:cuts[d + 1]]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write files below ``folder`` in ascending ``doc_id`` order.

    Returns one row per file: ``path``, ``file_order``, ``documents`` and ``tokens``. A task that runs again writes a
    new file under another name, and only the files in the returned table count. Null ids come
    first; null texts are empty and hold the end id alone; each repeated row is written.
    ``tokenizer`` is a path that every executor can read.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder, end = None, load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        place, total = TaskContext.get().partitionId(), 0
        system, base = open_folder(folder)
        path = f"{base}/tokens-{place:06d}-{uuid.uuid4().hex}.zst"
        for batch in text_slices(batches, size=1 << 20):
            if writer is None:
                system.create_dir(base, recursive=True)
                writer = TokenFileWriter(system.open_output_stream(path, compression=None))
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                writer.add(doc_id, ids + end)
                total += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            name = f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"
            yield pa.RecordBatch.from_pydict({"path": [name], "file_order": [place], "documents": [len(writer.index)], "tokens": [total]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stage(ordered.mapInArrow(write, "path string, file_order long, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each document of ``files``."""
    before = Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("offset").to_pylist()):
                system, plain = open_folder(path)
                with system.open_input_file(plain) as stream:
                    tokens = TokenFile(stream)
                    starts = offset + np.concatenate([[0], np.cumsum(tokens.index["tokens"])])
                    rows: list[tuple] = []
                    held = 0
                    for d, ids in tokens.documents():
                        rows.append((int(tokens.index["doc_id"][d]) if tokens.index["known"][d] else None, int(starts[d]), ids.tobytes()))
                        held += 4 * len(ids)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays(_columns(rows), names=["doc_id", "start", "ids"])
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays(_columns(rows), names=["doc_id", "start", "ids"])

    return placed.repartition("path").mapInArrow(read, "doc_id long, start long, ids binary")


def _columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back and describe each document's ids."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = write_token_files(documents, tokenizer, scratch_path(spark, "tokens"), end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
