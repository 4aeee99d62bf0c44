"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt to groups of
bounded size, and each group packs its own by best-fit decreasing.  Dual-feasible
functions give a lower bound on the sequences that a group needs.  A group that meets
its bound is certified: nothing can be gained there.  The others hand the pieces of
their unfilled sequences on to fewer groups, which pack them anew, until every group is
certified or one group has seen all that was left.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lumenstat.llm.common import Stage, text_chunks
from lumenstat.sources.tables import read_table

#: Tokens of a sequence, and pieces that are packed together.
CAPACITY, GROUP_PIECES = 2048, 50_000
#: The same for pieces that carry their ids: a task holds a whole group, up to about 80 MB of ids.
GROUP_PIECES_WITH_IDS = 10_000

#: Distinct pre-tokens from which a table sorts out those it has not met for long.
TABLE_SIZE = 300_000

#: Letters and digits of the characters up to U+024F.
_LETTERS, _DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"


class Parts(dict[str, bytes]):
    """Ids by pre-token; ``find`` gives those of a new one."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, part: str) -> bytes:
        self[part] = ids = self.find(part)
        return ids


class TokenTable:
    """Ids of pre-tokens as little-endian unsigned 32-bit integers.

    The byte-level tokenizer splits texts by a published pattern and encodes each part by
    itself, so a part that was seen before needs no encoding, and a new one goes straight to
    the tokenizer's model.  When the table is full, the parts in use stay and the others go.
    """

    #: The pattern for characters of which all are letters, digits, white space or other signs by ``_plain``.
    _split = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+")
    #: Other texts are encoded whole.
    _plain = re.compile("[\x20-\x7e\t\n\r¡-ɏ‐-‧€]*")

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The model reads bytes as printable signs, one or more for each character.
        signs = ByteLevel(add_prefix_space=False, use_regex=False)
        plain = filter(self._plain.fullmatch, map(chr, range(ord("€") + 1)))
        self.signs = {ord(c): signs.pre_tokenize_str(c)[0][0] for c in plain}
        self.model = self.tokenizer.model
        self.recent, self.older = Parts(self._part_ids), {}

    def _part_ids(self, part: str) -> bytes:
        return self.older.get(part) or array("I", [t.id for t in self.model.tokenize(part.translate(self.signs))]).tobytes()

    def _text_ids(self, text: str) -> bytes:
        if not self._plain.fullmatch(text) or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        ids = b"".join(map(self.recent.__getitem__, self._split.findall(text)))
        if len(self.recent) > TABLE_SIZE:
            self.recent, self.older = Parts(self._part_ids), self.recent
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokenizer's ids for each text."""
        return [self._text_ids(t) for t in texts]


@lru_cache(maxsize=1)
def token_table(tokenizer_file: str) -> TokenTable:
    """The table of this worker, which keeps it from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")             # a task has one core
    return TokenTable(tokenizer_file)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                  end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise each document, add the end id and cut it into pieces of at most ``capacity``.

    Only longer documents are cut, into full pieces after a first one that takes the
    remainder.  Returns ``(doc_id, piece, start, length, ids_crc32)``, and the packed
    ``ids`` if wanted.  Null and empty texts consist of the end id.
    """
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(tokenizer_file)
        for batch, texts in text_chunks(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), table.encode([t.decode() for t in texts]), strict=True):
                ids += end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), *[part] * with_ids))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that these pieces need at least, whatever the packing.

    For each threshold t up to half the capacity, the function that counts lengths above
    ``capacity - t`` as full, drops those below t and keeps the others is dual feasible:
    lengths that fit together never sum to more than the capacity after it.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    pieces = np.concatenate((np.cumsum(count[::-1])[::-1], [0]))           # as long as i or longer
    tokens = np.concatenate((np.cumsum((count * np.arange(capacity + 1))[::-1])[::-1], [0]))
    t = np.arange(capacity // 2 + 1)
    full = pieces[capacity - t + 1]
    kept = tokens[t] - tokens[capacity - t + 1]
    return int((full + -(-kept // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of each piece, and the room left in each bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]            # open bins by room
    some = 0                                                               # bit r: a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = some >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1                  # the tightest
            at = having[left].pop()
            if not having[left]:
                some &= ~(1 << left)
        else:
            at, left = len(room), capacity
            room.append(capacity)
        bins[i], offsets[i] = at, capacity - left
        room[at] = left = left - size
        if left:
            having[left].append(at)
            some |= 1 << left
    return bins, offsets, np.array(room, np.int64)


def pack(pieces: DataFrame, stage: Stage, capacity: int = CAPACITY,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, piece, length, ...)``.

    Every row gets a place of its own, also repeated rows and those without ``doc_id``.
    Sequence ids are unique but not dense.  An empty table gives no rows.
    """
    schema = StructType([*pieces.schema, *(StructField(name, kind) for name, kind in (
        ("sequence_id", LongType()), ("offset", LongType()), ("open", BooleanType())))])

    def packer(turn: int, last: bool):
        def run(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([(name, "descending") for name in ("length", "doc_id", "piece")])
            lengths = rows["length"].to_numpy()
            bins, offsets, room = best_fit(lengths, capacity)
            certified = last or len(room) == lower_bound(lengths, capacity)
            # Turn, group and bin together name a sequence.
            first = (turn << 56) + (rows["group"][0].as_py() << 24)
            return (rows.drop_columns("group").append_column("sequence_id", pa.array(first + bins))
                    .append_column("offset", pa.array(offsets))
                    .append_column("open", pa.array((room[bins] > 0) & (not certified))))
        return run

    done, left_over, turn, last = [], pieces, 0, False
    groups = -(-pieces.count() // group_pieces) or 1
    while True:
        last = last or groups == 1
        packed = stage(left_over.withColumn("group", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(groups)))
                       .groupBy("group").applyInArrow(packer(turn, last), schema), f"packed-{turn}")
        done.append(packed.where("not open").drop("open"))
        left_over = packed.where("open").select(*pieces.columns)
        left = left_over.count()
        if not left:
            break
        # What is left over meets pieces of other groups; groups never grow beyond their size.
        fewer = -(-left // group_pieces)
        turn, groups, last = turn + 1, fewer, fewer >= groups
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    return places


def pack_documents(docs: DataFrame, stage: Stage, tokenizer_file: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place, and its packed ``ids`` if wanted."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stage(cut_documents(docs, tokenizer_file, with_ids=with_ids), "pieces"), stage,
                group_pieces=GROUP_PIECES_WITH_IDS if with_ids else GROUP_PIECES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), Stage(spark, "packing"))
