"""Token files: documents as token ids, entropy-coded in blocks that decode independently.

A file set is a Parquet folder; every row is a segment of consecutive documents:

* ``part``, ``seq``: order of the segments; ``before``: tokens of earlier segments of the part
* ``doc_ids``, ``doc_tokens``: the documents and their token counts, in order
* ``payload``: the ids, coded by ``encode`` with a range asymmetric numeral system (rANS)

A payload holds one frequency table that its blocks share, and per block a checkpoint (the
coder's states and the place of its words) and a checksum, so blocks decode in parallel and
damage is found.  All numbers are little-endian.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import body
from airpulse.llm.pointers import SLICE, Texts, cut

MAGIC = b"RANS"
HEAD = struct.Struct("<4sIIIIIII")  # magic, tokens, symbols, blocks, steps, table bytes, words, checksum of what precedes the words
LANES = 128  # interleaved coders of a block
BLOCK = 1 << 16  # tokens of a block
SEGMENT = 1 << 21  # tokens after which a segment is closed, at the end of a document
BITS = 20  # frequencies of a table add up to 2**BITS
LOW = np.uint64(1 << 31)
END = 0


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**BITS, each at least 1."""
    room = (1 << BITS) - len(counts)
    scaled = 1 + counts.astype(np.uint64) * np.uint64(room) // np.uint64(counts.sum())
    scaled[np.argmax(counts)] += np.uint64((1 << BITS) - int(scaled.sum()))
    return scaled


def encode(ids: np.ndarray) -> bytes:
    """Payload of a sequence of token ids; at most 2**BITS - 1 different ones."""
    n = len(ids)
    if not n:
        return HEAD.pack(MAGIC, 0, 0, 0, 0, 0, 0, 0)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts).astype(np.uint32)
    frequency = _frequencies(counts[symbols])
    start = np.concatenate([[0], np.cumsum(frequency)[:-1]]).astype(np.uint64)
    code = np.zeros(len(counts), np.uint32)
    code[symbols] = np.arange(len(symbols))
    blocks = -(-n // BLOCK)
    steps = -(-n // (blocks * LANES))
    grid = np.full(blocks * steps * LANES, np.argmax(frequency), np.uint32)
    grid[:n] = code[ids]
    grid = np.ascontiguousarray(grid.reshape(blocks, steps, LANES).transpose(1, 0, 2)).reshape(steps, -1)
    state = np.full(blocks * LANES, LOW)
    words, sent = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
    for t in range(steps - 1, -1, -1):
        f = frequency[grid[t]]
        full = state >= f << np.uint64(63 - BITS)
        words[t], sent[t] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> np.uint64(32), state)
        q = state // f
        state = (q << np.uint64(BITS)) + (state - q * f) + start[grid[t]]
    by_block = lambda x: x.reshape(steps, blocks, LANES).transpose(1, 0, 2)
    stream, sent = by_block(words)[by_block(sent)], by_block(sent)
    lengths = sent.sum((1, 2)).astype(np.uint32)
    table = zlib.compress(np.diff(symbols, prepend=np.uint32(0)).astype("<u4").tobytes() + frequency.astype("<u4").tobytes(), 1)
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    sums = np.array([zlib.crc32(stream[a:b]) for a, b in zip(bounds, bounds[1:])], "<u4")
    front = table + lengths.astype("<u4").tobytes() + sums.tobytes() + state.astype("<u8").tobytes()
    return HEAD.pack(MAGIC, n, len(symbols), blocks, steps, len(table), len(stream), zlib.crc32(front)) + front + stream.astype("<u4").tobytes()


def decode(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks first to last (all by default); raises ValueError if the payload is damaged."""
    magic, n, kinds, blocks, steps, table_size, n_words, check = HEAD.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a token payload")
    if not n:
        return np.zeros(0, np.uint32)
    at = HEAD.size + table_size
    states_at = at + 8 * blocks
    words_at = states_at + 8 * blocks * LANES
    if len(payload) != words_at + 4 * n_words or zlib.crc32(payload[HEAD.size : words_at]) != check:
        raise ValueError("damaged token payload")
    table = np.frombuffer(zlib.decompress(payload[HEAD.size : at]), "<u4")
    symbols, frequency = np.cumsum(table[:kinds], dtype=np.uint32), table[kinds:].astype(np.uint64)
    start = np.concatenate([[0], np.cumsum(frequency)[:-1]]).astype(np.uint64)
    owner = np.repeat(np.arange(kinds, dtype=np.uint32), table[kinds:])
    lengths, sums = np.frombuffer(payload, "<u4", 2 * blocks, at).reshape(2, -1)
    places = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    last = blocks if last is None else min(last, blocks)
    stream = np.frombuffer(payload, "<u4", n_words, words_at)
    for k in range(first, last):
        if zlib.crc32(stream[places[k] : places[k + 1]]) != sums[k]:
            raise ValueError(f"damaged block {k}")
    state = np.frombuffer(payload, "<u8", blocks * LANES, states_at).reshape(blocks, LANES)[first:last].copy()
    place = places[first:last].copy()
    out = np.zeros((steps, last - first, LANES), np.uint32)
    stream = np.append(stream, np.uint32(0))
    for t in range(steps):
        slot = state & np.uint64((1 << BITS) - 1)
        code = owner[slot]
        out[t] = code
        state = frequency[code] * (state >> np.uint64(BITS)) + slot - start[code]
        empty = state < LOW
        rank = np.cumsum(empty, axis=1)
        read = stream[np.where(empty, place[:, None] + rank - 1, 0)]
        state = np.where(empty, state << np.uint64(32) | read, state)
        place += rank[:, -1]
    return symbols[out.transpose(1, 0, 2).reshape(-1)][: n - first * steps * LANES]


class TextEncoder:
    """Ids of whole texts by a tokenizer file, with each distinct word encoded once.

    A byte-level tokenizer cuts text before every blank or line end that something else
    follows, and after every run of letters, so the pieces between can be encoded apart.  The pieces of many texts are told
    apart at once by 64-bit hashes; only distinct ones go through the tokenizer, and those that
    come up again are remembered.  Other tokenizers get the texts as they are.
    """

    #: Pieces remembered, at most.
    REMEMBERED = 100_000
    BLANK = np.array([b in b" \t\n\x0b\x0c\r" for b in range(256)])
    #: Other characters that count as blanks; texts that hold one are encoded whole.
    RARE_BLANK = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
    LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
    #: Second bytes of the letters from U+00C0 to U+00FF.
    ACCENTED = np.array([128 <= b < 192 and b not in (0x97, 0xB7) for b in range(256)])

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        plain = str(self.tokenizer.pre_tokenizer).replace(" ", "")
        self.by_word = self.tokenizer.normalizer is None and plain.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in plain
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[int, bytes] = {}
        if self.by_word:
            # Words of Latin letters need no pattern to be told apart: the model alone encodes
            # them, each behind the sign of its blank (space or line end).
            self.latin = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x250)}
            names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
            self.alone = {}
            for blank in " \n":
                ((sign, _),) = self.tokenizer.pre_tokenizer.pre_tokenize_str(blank)
                words = Tokenizer(self.tokenizer.model)
                words.pre_tokenizer = Split(sign, "merged_with_next")
                if blank == " " or not any(n.startswith(sign) and n.strip(sign) for n in names):
                    self.alone[blank] = (words, sign, np.array([n.startswith(sign) for n in names]))

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces."""
        out: list[bytes | None] = [None] * len(pieces)
        for blank, (words, sign, opens) in self.alone.items():
            simple = [i for i, p in enumerate(pieces) if p[0] == blank and (w := p[1:]).isalpha() and (w.isascii() or max(w) < "\u0250")]
            if not simple:
                continue
            joined = sign + sign.join([w if (w := pieces[i][1:]).isascii() else w.translate(self.latin) for i in simple])
            found = np.array(words.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.kind)
            cuts = [*(np.flatnonzero(opens[found]) * self.kind.itemsize).tolist(), found.nbytes]
            found = found.tobytes()
            for i, a, b in zip(simple, cuts, cuts[1:], strict=False):
                out[i] = found[a:b]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._plain([pieces[i] for i in rest])):
            out[i] = ids
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of an Arrow column of UTF-8 bytes without nulls."""
        if not self.by_word:
            return [np.frombuffer(x, self.kind) for x in self._plain(texts.cast(pa.string()).to_pylist())]
        held = Texts(texts, exact=True)
        blank, letter = self.BLANK[held.bytes[: held.size]], self.LETTER[held.bytes[: held.size]]
        last = letter.copy()  # bytes that end a letter
        last[1:] |= (held.bytes[: held.size - 1] == 0xC3) & self.ACCENTED[held.bytes[1 : held.size]] if held.size else False
        new_piece = np.zeros(held.size + 1, bool)
        new_piece[:-2] = blank[:-1] & ~blank[1:]
        new_piece[held.bounds[1:] - 1] = False  # nothing follows the last character of a text
        new_piece[1:-1] |= last[:-1] & ~letter[1:] & (held.bytes[1 : held.size] < 128)  # a word ends at a mark or digit
        new_piece[held.bounds] = True
        starts = np.flatnonzero(new_piece[:-1])
        lengths = np.diff(np.append(starts, held.size))
        hashes, first, piece = np.unique(held.hashes(starts, lengths), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        ids = list(map(self.known.get, hashes))
        new = [i for i, x in enumerate(ids) if x is None]
        names = held.texts(starts[first[new]], lengths[first[new]]).to_pylist()
        for i, x in zip(new, self._learn(names)):
            ids[i] = x
        rare = np.zeros(len(ids), bool)
        rare[[i for i, name in zip(new, names) if self.RARE_BLANK.search(name)]] = True
        keep = (np.bincount(piece, minlength=len(ids)) > 1) & ~rare
        if len(self.known) > self.REMEMBERED:
            self.known = {}
        self.known.update([(hashes[i], ids[i]) for i in new if keep[i]])

        sizes = np.array(list(map(len, ids)), np.int64) // self.kind.itemsize
        place = np.concatenate([[0], np.cumsum(sizes)])
        each = sizes[piece]
        ends = np.concatenate([[0], np.cumsum(each)])
        flat = np.frombuffer(b"".join(ids), self.kind)[np.repeat(place[piece] - ends[:-1], each) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(starts, held.bounds)]
        out = [flat[a:b] for a, b in zip(bounds, bounds[1:])]

        odd = set((np.searchsorted(held.bounds, starts[rare[piece]], side="right") - 1).tolist())
        odd |= {i for s in self.special for i in np.flatnonzero(pc.match_substring(texts, s)).tolist()}
        odd = sorted(odd)
        for i, x in zip(odd, self._plain([texts[i].as_py().decode() for i in odd])):
            out[i] = np.frombuffer(x, self.kind)
        return out


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, so that later tasks find the common words of earlier ones."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all whole texts in ascending doc_id order, each document closed by id 0.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can open.  A null
    text is an empty one (only the end id); documents without an id come first; repeated ids
    are written as often as they occur.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        seq = before = held = 0
        names, sizes, ids = [], [], []

        def segment():
            tokens = np.concatenate(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int64()), pa.array([before], pa.int64()), pa.array([len(tokens)], pa.int64()),
                 pa.array([names], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int64())), pa.array([encode(tokens)], pa.binary())],
                names=["part", "seq", "before", "tokens", "doc_ids", "doc_tokens", "payload"],
            )

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for some in cut([batch], 1, SLICE):
                for name, tokens in zip(some.column(0).to_pylist(), encoder.encode(some.column(1))):
                    names.append(name)
                    sizes.append(len(tokens) + 1)
                    ids += [tokens, np.array([END], encoder.kind)]
                    held += len(tokens) + 1
                    if held >= SEGMENT:
                        yield segment()
                        seq, before, held = seq + 1, before + held, 0
                        names, sizes, ids = [], [], []
        if names:
            yield segment()

    of = docs.schema[doc_id].dataType.simpleString()
    ordered = docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"part int, seq bigint, before bigint, tokens bigint, doc_ids array<{of}>, doc_tokens array<bigint>, payload binary"
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token file set: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the crc32 of the
    decoded ids as unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    # One row for each part, which is one for each task that wrote.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("ahead")
    )
    of = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(row["payload"])
                ends = np.cumsum(row["doc_tokens"])
                if ends[-1] != len(ids):
                    raise ValueError("token counts and payload differ")
                starts = ends - row["doc_tokens"]
                texts = [ids[a:b] for a, b in zip(starts, ends)]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    "start": pa.array(starts + row["ahead"] + row["before"]), "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(t.astype("<u4")) for t in texts], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([t.astype(np.int32) for t in texts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = f"doc_id {of}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return files.join(F.broadcast(parts), "part").select("before", "ahead", "doc_ids", "doc_tokens", "payload").mapInArrow(run, schema)


def new_folder(spark, name: str) -> str:
    """A path for a new table in the shared folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
