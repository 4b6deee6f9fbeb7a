"""Remove passages that an earlier document already holds.

A window is ``width`` consecutive words. Every window has a minimiser, the smallest hash
among its runs of a few words, and equal windows have equal minimisers. Consecutive windows
sharing a minimiser form one stretch of text, so they need one row instead of one each:

1. A scan describes every stretch by minimiser and content hash, without its text.
2. Stretches repeated whole are settled by the smallest document id per content.
3. Where one minimiser has several contents, one copy of each content is packed as text and
   sent to the minimiser's bucket, whose sorted windows show which ones an earlier document has.
   A large bucket is dealt out in blocks. Each block settles all but the first document of a window,
   and the first ones of all blocks are then compared by a digest of the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.tables import hide_names, stage, whole_groups
from playlog.llm.words import find_words, hash_words, mix, run_hashes, text_slices, within

SEED_WORDS = 8
LONGEST = 256
BLOCK = 512
SPAN = "array<struct<start:int,n:int,bucket:long,blocks:long,block:long>>"


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of each run of ``n`` consecutive values."""
    size, reach = len(values) - n + 1, 1
    while reach * 2 <= n:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:size], values[n - reach:n - reach + size])


def _stretches(width: int):
    seed = min(SEED_WORDS, width)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            if len(words.start) < width:
                continue
            hashes = hash_words(words)
            low = _lowest(run_hashes(hashes, seed), width - seed + 1)
            at = np.flatnonzero(within(words.first, width))
            if not len(at):
                continue
            low = low[at]
            new = np.ones(len(at), bool)
            new[1:] = (low[1:] != low[:-1]) | (at[1:] != at[:-1] + 1)
            begin = np.flatnonzero(new)
            # the longest stretches, in text that repeats itself, are cut to a bounded length
            position = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
            begin = np.flatnonzero(position % LONGEST == 0)
            n = np.diff(np.append(begin, len(at)))
            start = at[begin]
            place = np.arange(1, LONGEST + width, dtype=np.uint64)
            weight = mix(place) | np.uint64(1)
            content = np.zeros(len(start), np.uint64)
            for i in range(int(n.max()) + width - 1):
                live = np.flatnonzero(n + width - 1 > i)
                content[live] += mix(hashes[start[live] + i] ^ place[i]) * weight[i]
            doc = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), batch.column("version").take(pa.array(doc)),
                pa.array((start - words.first[doc]).astype(np.int32)), pa.array(n.astype(np.int32)),
                pa.array(low[begin].view(np.int64)), pa.array(mix(content + n.astype(np.uint64)).view(np.int64))],
                names=["doc_id", "version", "start", "n", "bucket", "content"])

    return scan


def _pack(width: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, version, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "text", "spans"))):
                words = text.encode().split()
                for s in spans:
                    piece = b" ".join(words[s["start"]:s["start"] + s["n"] + width - 1])
                    rows.append((s["bucket"], s["block"], s["blocks"], piece, doc, version, s["start"]))
            if rows:
                names = ["bucket", "block", "blocks", "packed", "doc_id", "version", "start"]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return pack


def _compare(width: int):
    """Sort a block's windows; all but those of the smallest document id are repeats.

    Those of the smallest id come with a digest of the window if the bucket has other blocks.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["bucket", "block"]):
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                columns = {c: table.column(c).slice(lo, hi - lo).to_pylist() for c in table.column_names}
                windows, out = [], []
                for r, text in enumerate(columns["packed"]):
                    ends = [i for i, b in enumerate(text) if b == 32] + [len(text)]
                    begins = [0] + [e + 1 for e in ends[:-1]]
                    windows += [(text[begins[i]:ends[i + width - 1]], columns["doc_id"][r], r, i) for i in range(len(ends) - width + 1)]
                windows.sort()
                first, digest, alone = (None, None), None, columns["blocks"][0] == 1
                for window, doc, r, i in windows:
                    if window != first[0]:
                        first = (window, doc)
                        digest = None if alone else hashlib.blake2b(window, digest_size=16).digest()
                    if doc > first[1] or not alone:
                        out.append((doc, columns["version"][r], columns["start"][r] + i, 1, None if doc > first[1] else digest))
                if out:
                    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                     names=["doc_id", "version", "start", "n", "window"])

    return compare


def pack_stretches(known: DataFrame, met: DataFrame, width: int, size: int) -> DataFrame:
    """The text of one copy of each content in ``met``, dealt to blocks of about ``size`` rows of a ``bucket``."""
    blocks = F.ceil(F.col("contents") / size)
    spans = (met.where("doc_id = first_doc and contents > 1")
             .groupBy("doc_id", "version")
             .agg(F.collect_set(F.struct("start", "n", "bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("content"), blocks).alias("block")))
                  .cast(SPAN).alias("spans")))
    return known.join(spans, ["doc_id", "version"]).select("doc_id", "version", "text", "spans").mapInArrow(
        _pack(width), "bucket long, block long, blocks long, packed binary, doc_id long, version long, start int")


def repeated_windows(docs: DataFrame, width: int = 50, size: int = BLOCK) -> DataFrame:
    """Stretches of ``n`` windows from word ``start`` that also start in a document with a smaller id.

    ``docs`` has ``doc_id`` (long), ``version`` (a hash that tells different texts of one id apart)
    and ``text``. Rows without id or text take no part. Text is compared in blocks of about ``size`` stretches.
    """
    known = docs.where("doc_id is not null and text is not null")
    stretches = stage(known.mapInArrow(
        _stretches(width), "doc_id long, version long, start int, n int, bucket long, content long"), "stretches")
    contents = stretches.groupBy("bucket", "content").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    buckets = contents.groupBy("bucket").agg(F.count(F.lit(1)).alias("contents"), F.max("last_doc").alias("last_doc"),
                                             F.min("first_doc").alias("first_doc")).where("first_doc < last_doc")
    shared = contents.drop("last_doc").join(buckets.select("bucket", "contents"), "bucket")
    met = stage(stretches.join(shared, ["bucket", "content"]), "shared-stretches")
    whole = met.where("doc_id > first_doc").select("doc_id", "version", "start", "n")
    compared = stage(pack_stretches(known, met, width, size).repartition("bucket", "block").sortWithinPartitions("bucket", "block")
                     .mapInArrow(_compare(width), "doc_id long, version long, start int, n int, window binary"), "compared-windows")
    settled, open_ = compared.where("window is null").drop("window"), compared.where("window is not null")
    earliest = open_.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    later = open_.join(earliest, "window").where("doc_id > first_doc").select("doc_id", "version", "start", "n")
    return whole.unionByName(settled).unionByName(later)


def _cut(width: int, names: list[str]):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            texts, counts, removed, digests = [], [], [], []
            for d, (text, spans) in enumerate(zip(batch.column("text"), batch.column("_spans"))):
                lo, hi = words.first[d], words.first[d + 1]
                start, end = words.start[lo:hi], words.end[lo:hi]
                keep = np.ones(hi - lo, bool)
                for s in spans.as_py() or ():
                    keep[s["start"]:s["start"] + s["n"] + width - 1] = False
                base = words.data
                if keep.all():
                    texts.append(text.as_py())
                    kept = texts[-1].encode().split() if texts[-1] else []
                else:
                    first = np.flatnonzero(keep & np.append(True, ~keep[:-1]))
                    last = np.flatnonzero(keep & np.append(~keep[1:], True))
                    # each kept run takes the white space behind it, so that runs stay apart
                    stop = np.append(start[1:], end[-1])
                    kept_text = b"".join(base[start[a]:stop[b]].tobytes() for a, b in zip(first, last))
                    texts.append(kept_text.decode().rstrip(" \t\n\r\x0b\x0c"))
                    kept = kept_text.split()
                counts.append(int(hi - lo))
                removed.append(int(hi - lo - keep.sum()))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names=names)

    return cut


def remove_repeats(documents: DataFrame, width: int = 50) -> DataFrame:
    """``documents`` without the words of windows that start in a document with a smaller ``doc_id``.

    Windows are judged on the input, whatever is removed elsewhere. ``text`` loses the repeated
    words and is otherwise unchanged; ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept
    words joined by one space) are added, replacing input columns of those names. Rows with
    a null id or text, and texts shorter than ``width`` words, come back whole. Rows sharing an id
    never count as earlier than one another, and repeated rows each get the same result.
    """
    added = ["n_words", "n_removed", "kept_sha256"]
    hidden, restored = hide_names(documents.drop(*added), ["doc_id", "text"])
    base = hidden.withColumn("_version", F.xxhash64("text"))
    slim = base.select("doc_id", F.col("_version").alias("version"), "text")
    spans = (repeated_windows(slim, width).distinct().groupBy("doc_id", F.col("version").alias("_version"))
             .agg(F.collect_list(F.struct("start", "n")).alias("_spans")))
    joined = base.join(spans, ["doc_id", "_version"], "left")
    fields = {f.name: f for f in base.schema.fields if f.name != "_version"}
    schema = ", ".join([f"`{n}` {f.dataType.simpleString()}" for n, f in fields.items()]
                       + ["n_words long", "n_removed long", "kept_sha256 string"])
    return joined.mapInArrow(_cut(width, [*fields, *added]), schema).select(*restored, *added)


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of what is kept."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_sha256")
