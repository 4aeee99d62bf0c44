"""SentencePiece encoding and decoding through a table of distinct chunks.

The library marks each space with U+2581.  When no piece has a marker behind another
character, pieces never cross from a word into the next marker.  Then a text's pieces
are those of its chunks (markers and the word behind them), and each distinct chunk is
segmented once per task and looked up by position ever after.  A model whose pieces do
cross markers, or whose normaliser changes texts, is applied to whole texts instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import text_chunks
from lumenstat.sources.tables import read_table

MARK = "▁"

#: Chunks that a task remembers; when there are more, it starts its table anew.
TABLE_SIZE = 150_000


class ChunkTable(dict):
    """Ids of chunks as little-endian unsigned 32-bit integers, made on first use."""

    _chunk = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

    def __init__(self, model_file: str) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        probe = " a  b\t ﬁⅨ "
        self.by_chunk = (self.model.normalize(probe) == MARK + probe.replace(" ", MARK)
                         and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces))
        self.ends = [np.uint32(i).tobytes() for i in (self.model.bos_id(), self.model.eos_id())]

    def __missing__(self, chunk: str) -> bytes:
        # The library puts a marker before every text, which stands for the chunk's own first one.
        ids = [self.model.piece_to_id(MARK)] if chunk == MARK else self.model.encode(chunk[1:])
        self[chunk] = packed = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text between the begin and end ids."""
        if not text:
            return self.ends[0] + self.ends[1]
        if not self.by_chunk:
            return self.ends[0] + np.array(self.model.encode(text), "<u4").tobytes() + self.ends[1]
        if len(self) > TABLE_SIZE:
            self.clear()
        chunks = self._chunk.findall(MARK + text.replace(" ", MARK))
        return b"".join([self.ends[0], *map(self.__getitem__, chunks), self.ends[1]])

    def decode(self, ids: bytes) -> str:
        """The library's text for packed ids."""
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode the ``text`` of every row and decode it again.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers, with begin and
    end id) and ``decoded``.  A null or empty text has the begin and end id alone and
    decodes to an empty text.  Other columns are ignored; an empty table gives no rows.
    ``model_file`` must lie at the same path on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_file)
        for batch, texts in text_chunks(batches):
            ids = [table.encode(t.decode()) for t in texts]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary()),
                                   "decoded": pa.array(map(table.decode, ids), pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def piece_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), model_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
