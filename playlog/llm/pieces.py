"""Merging a SentencePiece vocabulary: seeded merge-dropout, exact decoding and a counting transducer.

Byte-pair merging joins the best-scored neighbouring pieces until none can be joined. No piece
has a word mark behind another character, so a text splits into words (a run of marks and the
characters up to the next one) that are merged on their own.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.tables import hide_names
from playlog.llm.words import mix, text_bytes, text_slices

MARK = "▁"
REMEMBERED = 500_000  # words that a worker remembers
WORD = 200  # longer words are not remembered
DRAWS = 64
STEP = 0x9E3779B97F4A7C15
TOGETHER = 22  # characters of the longest words that are merged together; none asks for more than DRAWS draws
SHORT = 100
CLOSED = 1 << 30


@cache
def load_pieces(path: str) -> "Pieces":
    return Pieces(path)


class Pieces:
    """A merging vocabulary: ``score`` and ``ids`` by piece; characters outside it are spelt in bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(size)]
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.ids = {t: i for i, t in enumerate(self.texts) if not special[i]}
        self.letters = set("".join(self.texts))
        self.score = {t: model.get_score(i) for t, i in self.ids.items()}
        places = {score: i for i, score in enumerate(sorted(set(self.score.values()), reverse=True))}
        self.rank = {text: places[score] for text, score in self.score.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.value = {i: b for b, i in enumerate(self.bytes)}
        self.spelt = [bytes([self.value[i]]) if i in self.value else t.replace(MARK, " ").encode() for i, t in enumerate(self.texts)]

    def merge(self, text: str, skip: Callable[[], bool] | None = None) -> list[str]:
        """The pieces of one word. ``skip`` is asked once for each possible merge and may turn it down."""
        return self._merge_short(text, skip) if len(text) <= SHORT else self._merge_long(text, skip)

    def _merge_short(self, text: str, skip: Callable[[], bool] | None) -> list[str]:
        """The agenda is a plain list of the merges open at each place, which is quickest for a few characters."""
        rank, parts = self.rank.get, list(text)
        agenda = [CLOSED if (r := rank(a + b, CLOSED)) < CLOSED and skip and skip() else r for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) < CLOSED:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            for j in (i - 1, i):
                if 0 <= j < len(agenda):
                    r = rank(parts[j] + parts[j + 1], CLOSED)
                    agenda[j] = CLOSED if r < CLOSED and skip and skip() else r
        return parts

    def _merge_long(self, text: str, skip: Callable[[], bool] | None) -> list[str]:
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts):
                joined = parts[a] + parts[b]
                if joined in self.score and not (skip and skip()):
                    heapq.heappush(agenda, (-self.score[joined], a, b, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while agenda:
            _, a, b, joined = heapq.heappop(agenda)
            if parts[a] is None or parts[b] is None or after[a] != b or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b], after[a] = joined, None, after[b]
            if after[b] < len(parts):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p in parts if p is not None]

    def encode_pieces(self, pieces: list[str]) -> list[int]:
        return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; the mark put before its first word is dropped."""
        return b"".join(map(self.spelt.__getitem__, ids)).decode()[1:]


def split_words(text: str) -> list[str]:
    """Words with the spaces before them, the first one gaining one. A text of n words has n rows."""
    words = text.split(" ")
    if "" not in words:
        return words
    out, spaces = [], 0
    for w in words:
        if w:
            out.append(" " * spaces + w)
            spaces = 0
        else:
            spaces += 1
    return out + [" " * (spaces - 1)] if spaces else out


@cache
def load_dropout_encoder(model: str, dropout: float) -> "DropoutEncoder":
    return DropoutEncoder(load_pieces(model), dropout)


@cache
def load_transducer(model: str) -> "CountingTransducer":
    return CountingTransducer(load_pieces(model))


class PairTable:
    """Which pairs of pieces can be joined, for whole arrays of pairs: a hash table with open addresses."""

    def __init__(self, pieces: Pieces):
        ids, self.size = pieces.ids, len(pieces.texts)
        pairs = [(ids[t[:i]] * self.size + ids[t[i:]], pieces.rank[t], joined) for t, joined in ids.items()
                 for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids]
        key, rank, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, (8 * len(key)).bit_length())
        self.key, self.rank, self.joined = np.full(1 << self.bits, -1), np.full(1 << self.bits, CLOSED, np.int32), np.zeros(1 << self.bits, np.int32)
        at, left = self._slot(key), np.arange(len(key))
        while len(left):
            free = left[self.key[at[left]] < 0]
            self.key[at[free]] = key[free]
            left = left[self.key[at[left]] != key[left]]
            at[left] = (at[left] + 1) % len(self.key)
        self.rank[at], self.joined[at] = rank, joined

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * np.uint64(STEP) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The places of pairs in ``rank`` and ``joined``; a pair that cannot be joined gets a place of rank ``CLOSED``."""
        key = (a.astype(np.int64) * self.size + b).ravel()
        at = self._slot(key)
        found = self.key[at]
        left = np.flatnonzero((found != key) & (found >= 0))
        while len(left):
            at[left] = (at[left] + 1) % len(self.key)
            found = self.key[at[left]]
            left = left[(found != key[left]) & (found >= 0)]
        return at.reshape(a.shape)


class DropoutEncoder:
    """Encodes texts with some merges left out, drawn anew for every word of every text.

    The draws of a word are hashes of its text's key and its place, read in the order in which merging asks
    for them. All words of a batch are merged together: from the longest down, words of n parts take one merge each
    and join those of n - 1 parts.
    """

    def __init__(self, pieces: Pieces, dropout: float):
        self.pieces, self.limit, self.pairs = pieces, round(dropout * 2**16), PairTable(pieces)
        self.letter = np.full(0x110000, -1, np.int32)
        for text, i in pieces.ids.items():
            if len(text) == 1:
                self.letter[ord(text)] = i
        # a space is read as a mark; a mark that stands in the text itself is not a piece
        self.letter[ord(" ")], self.letter[ord(MARK)] = self.letter[ord(MARK)], -1

    def _draws(self, keys: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Whether each of the merges asked for from ``begin`` to ``end``, multiples of 4, is left out; a row for each key."""
        steps = np.arange(begin // 4 + 1, end // 4 + 1, dtype=np.uint64) * np.uint64(STEP)
        return mix(keys[:, None] + steps).view(np.uint16) < self.limit

    def _cut(self, word: str, key: np.ndarray) -> list[int]:
        """The ids of one word of any length and characters."""
        draws: list[bool] = []
        asked = 0

        def skip() -> bool:
            nonlocal asked
            if asked == len(draws):
                draws.extend(self._draws(key, asked, asked + DRAWS)[0].tolist())
            asked += 1
            return draws[asked - 1]

        held = None
        if MARK in word:
            # a mark that stands in the text itself is spelt in bytes, so that it is not read back as a space;
            # a character that neither the word nor any piece holds keeps its place
            held = next(c for c in map(chr, range(0xF0000, 0x110000)) if c not in word and c not in self.pieces.letters)
            word = word.replace(MARK, held)
        parts = self.pieces.merge(word.replace(" ", MARK), skip if self.limit else None)
        spelt = [self.pieces.bytes[b] for b in MARK.encode()]
        return [i for p in parts for i in (spelt if p == held else self.pieces.encode_pieces([p]))]

    def _merge_together(self, letters: np.ndarray, begin: np.ndarray, size: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the words at ``begin``; yields words that are done, by their places in ``begin``, and their pieces, a row for each."""
        pairs, order = self.pairs, np.argsort(size, kind="stable")
        bounds = np.searchsorted(size[order], np.arange(TOGETHER + 2))
        word, drawn, asked = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        parts, agenda = np.zeros((0, TOGETHER), np.int32), np.zeros((0, TOGETHER - 1), np.int32)

        def offer(rank: np.ndarray, drawn: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(drawn >> place & np.uint64(1), np.int32(CLOSED), rank)

        for n in range(TOGETHER, 0, -1):
            new = order[bounds[n]:bounds[n + 1]]
            own = letters[begin[new][:, None] + np.arange(n)]
            rank = pairs.rank[pairs.find(own[:, :-1], own[:, 1:])]
            draws = np.zeros((len(new), 8), np.uint8)
            if self.limit and n > 1:
                bits = np.packbits(self._draws(keys[new], 0, min(DRAWS, -(-3 * (n - 1) // 4) * 4)), axis=1, bitorder="little")
                draws[:, :bits.shape[1]] = bits
            draws = draws.view(np.uint64)[:, 0]
            can = np.cumsum(rank < CLOSED, axis=1, dtype=np.uint64)
            rank = offer(rank, draws[:, None], np.maximum(can, 1) - np.uint64(1))
            word, drawn = np.concatenate([word, new]), np.concatenate([drawn, draws])
            asked = np.concatenate([asked, can[:, -1] if n > 1 else np.zeros(len(new), np.uint64)])
            parts, agenda = np.concatenate([parts, own]), np.concatenate([agenda, rank])
            if n == 1:
                yield word, parts
                return
            best = agenda.argmin(axis=1)
            go = agenda[np.arange(len(word)), best] < CLOSED
            yield word[~go], parts[~go]
            word, drawn, asked, parts, agenda, best = word[go], drawn[go], asked[go], parts[go], agenda[go], best[go]
            row = np.arange(len(word))
            parts[row, best] = pairs.joined[pairs.find(parts[row, best], parts[row, best + 1])]
            parts = np.delete(parts.ravel(), row * n + best + 1).reshape(len(word), n - 1)
            agenda = np.delete(agenda.ravel(), row * (n - 1) + best).reshape(len(word), n - 2)
            for at, there in ((best - 1, best > 0), (best, best < n - 2)):
                r, c = row[there], at[there]
                rank = pairs.rank[pairs.find(parts[r, c], parts[r, c + 1])]
                agenda[r, c] = offer(rank, drawn[r], asked[r])
                asked[r] += (rank < CLOSED).astype(np.uint64)

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[bytes]:
        """Ids of each text as 32-bit integers; equal texts with different ``keys`` are cut independently."""
        whole = "".join([" " + t for t in texts if t])
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) + 1 if t else 0 for t in texts])]).astype(np.int64)
        # a word is a run of spaces and the characters up to the next one
        starts = codes == 32
        starts[1:] &= codes[:-1] != 32
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        begin = np.flatnonzero(starts)
        size, first = np.diff(begin, append=len(codes)), np.searchsorted(begin, bounds)
        place = np.arange(len(begin)) - np.repeat(first[:-1], np.diff(first))
        each = mix(np.repeat(keys, np.diff(first)) + mix(place.astype(np.uint64)))

        letters = self.letter[codes]
        alike = (np.minimum.reduceat(letters, begin) >= 0 if len(begin) else np.zeros(0, bool)) & (size <= TOGETHER)
        together, alone = np.flatnonzero(alike), np.flatnonzero(~alike)
        done = [(together[w], p) for w, p in self._merge_together(letters, begin[together], size[together], each[together])]
        done += [(np.array([i]), np.array([self._cut(whole[begin[i]:begin[i] + size[i]], each[i:i + 1])], np.int32)) for i in alone.tolist()]
        count = np.zeros(len(begin), np.int64)
        for w, p in done:
            count[w] = p.shape[1]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = np.zeros(ends[-1], np.int32)
        for w, p in done:
            ids[ends[w][:, None] + np.arange(p.shape[1])] = p
        data, cuts = ids.tobytes(), (4 * ends[first]).tolist()
        return [data[lo:hi] for lo, hi in zip(cuts, cuts[1:])]


def encode_with_dropout(documents: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``documents`` with ``ids``, the pieces of each text as an array, replacing a column of that name.

    Each possible merge is left out with chance ``dropout``, by a hash of the seed, the document (``doc_id``
    and text), its copy and the place, so every occurrence of a word is cut on its own, also in repeated rows, and a
    rerun cuts it alike. ``Pieces.decode`` gives back every text exactly. Null texts have null ids, empty
    texts none. ``model`` is a path on every executor.
    """
    rows, restored = hide_names(documents.drop("ids"), ["doc_id", "text"])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + ["ids array<int>"])
    # rows that share an id and text are numbered in the order of their other columns; maps have no order
    others = [F.col(f"`{f.name}`") for f in rows.schema.fields if f.name != "text" and "map<" not in f.dataType.simpleString()]
    document = F.xxhash64(F.lit(seed), "doc_id", "text")
    copy = F.row_number().over(Window.partitionBy("_document").orderBy(F.xxhash64(*others)))
    keyed = rows.withColumn("_document", document).withColumn("_key", F.xxhash64("_document", copy)).drop("_document")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_dropout_encoder(model, dropout)
        for batch in text_slices(batches, size=1 << 20):
            texts = batch.column("text").to_pylist()
            codes = encoder.encode(texts, batch.column("_key").to_numpy().view(np.uint64))
            offsets = np.concatenate([[0], np.cumsum([len(c) // 4 for c in codes])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(codes), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([t is None for t in texts]))
            kept = batch.drop_columns(["_key"])
            yield pa.RecordBatch.from_arrays([*kept.columns, ids], names=[*kept.schema.names, "ids"])

    return keyed.mapInArrow(encode, schema).select(*restored, "ids")


def decode_ids(encoded: DataFrame, model: str, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``ids`` in ``column``; null ids give null."""
    rows = encoded.drop(column)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + [f"`{column}` string"])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            texts = [None if not ids.is_valid else pieces.decode(ids.values.to_numpy().tolist()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, column])

    return rows.mapInArrow(decode, schema)


class CountingTransducer:
    """A deterministic automaton over characters whose transitions carry the change in the number of tokens.

    The last piece of a prefix is the one that stays apart from the last piece before it. A
    state therefore needs only the last pieces, and the counts relative to now, at the places
    where a longer piece may still begin: the reach of the longest suffix that begins some piece. States
    are compiled when first entered. A word mark starts anew, so a word maps every entry state to
    the same exit state and count; maps of words then compose by adding up the counts.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.begins = {p[:i] for p in pieces.ids for i in range(1, len(p))}
        self.known: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, int] = {}
        self.content: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.apart: dict[tuple[str, str], bool] = {}
        self.start = self._state("", ((None, 0),))

    def _state(self, tail: str, lasts: tuple) -> int:
        key = (tail, lasts)
        if key not in self.states:
            self.states[key] = len(self.content)
            self.content.append(key)
            self.moves.append({})
        return self.states[key]

    def _stay_apart(self, a: str | None, b: str) -> bool:
        if a is None:
            return True
        known = self.apart.get((a, b))
        if known is None:
            known = self.apart[a, b] = self.pieces.merge(a + b) == [a, b]
        return known

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        tail, lasts = self.content[state]
        text = tail + char
        piece, count = char, None
        for size in range(len(text), 0, -1):
            piece = text[-size:]
            last, before = lasts[size - 1]
            if (piece in self.pieces.ids or size == 1) and self._stay_apart(last, piece):
                count = before + (1 if piece in self.pieces.ids else len(piece.encode()))
                break
        size = next((n for n in range(len(text), 0, -1) if text[-n:] in self.begins), 0)
        now = ((piece, 0), *((p, c - count) for p, c in lasts[:size]))
        return self._state(text[len(text) - size:], now), count

    def count(self, word: str) -> int:
        state, total = self.start, 0
        for char in word:
            move = self.moves[state].get(char)
            if move is None:
                move = self.moves[state][char] = self._compile(state, char)
            state = move[0]
            total += move[1]
        return total


def count_pieces(documents: DataFrame, model: str) -> DataFrame:
    """``documents`` with ``n_bytes`` and ``n_tokens`` of each text, replacing columns of those names.

    Counts equal those of encoding the whole text with the model. Null and empty texts have none.
    """
    rows = documents.drop("n_bytes", "n_tokens")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + ["n_bytes long", "n_tokens long"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(model)
        known = transducer.known
        for batch in text_slices(batches):
            if len(known) > REMEMBERED:
                known.clear()
            if len(transducer.content) > REMEMBERED // 5:
                transducer.reset()
            # the model reads a mark that stands in the text as a space
            words = [split_words(t.replace(MARK, " ")) if t else [] for t in batch.column("text").to_pylist()]
            new = {w for ws in words for w in ws if w not in known}
            for word in new:
                known[word] = transducer.count(MARK + word.replace(" ", MARK))
            # each word's map is its count, so the running sum over all words is the scan of the maps
            each = np.fromiter((known[w] for ws in words for w in ws), np.int64)
            scan = np.concatenate([[0], np.cumsum(each)])
            ends = np.concatenate([[0], np.cumsum([len(ws) for ws in words])]).astype(np.int64)
            for word in new:
                if len(word) > WORD:
                    del known[word]
            sizes = np.diff(text_bytes(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(np.diff(scan[ends]))],
                                             names=[*batch.schema.names, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema)


def run_piece_encoding(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document under merge-dropout, and whether they decode to the same text."""
    model = model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_with_dropout(documents, model), model)
    return decoded.select("doc_id", F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens"), "ids",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def run_piece_counts(spark: SparkSession, tables_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    model = model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_pieces(documents, model).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
