"""Token ids of a corpus in Parquet files that readers can open selectively.

Each row holds a document's id, its number of tokens and its ids as a list.
Rows ascend by document id within and across files.  Version 2 pages store ids
with dictionary or delta encoding; bounded row groups and the page index let a
reader fetch one range of documents, or only the counts, without the rest.
"""

from __future__ import annotations

import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm.bpe import byte_letters
from hirelens.llm.rows import map_rows

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
# Encoded pieces that a worker process keeps; a piece takes about this much beside its letters and ids.
CACHE_BYTES = 64 << 20
PIECE_BYTES = 150

# How byte-level vocabularies split text into pieces that are encoded one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

# Byte-level models read each byte of a text as the letter at its place here.
BYTE_LETTERS = "".join(byte_letters())

# Texts with any of these hold more than words parted by single spaces or line breaks.
UNEVEN = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]


class PieceIds(dict[str, bytes]):
    """Token ids by piece of text; a piece that is not held yet is encoded by the tokenizer's own model."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.held_bytes = 0

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(punctuation)
        if word != piece and word[-1:].isalpha():
            # Punctuation after a letter is encoded apart from the word before it.
            ids = self[word] + self[piece[len(word) :]]
        else:
            if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():
                words = [charmap_decode(piece.encode(), "strict", BYTE_LETTERS)[0]]  # one word, nothing to split
            else:
                words = [word for word, _ in self.split(piece)]
            ids = array("I", [token.id for word in words for token in self.merge(word)]).tobytes()
        self[piece] = ids
        self.held_bytes += PIECE_BYTES + len(piece) + len(ids)
        return ids


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, asking it once for each distinct piece."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = regex.compile(PIECES)
        self.cache = PieceIds(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.cache.held_bytes > CACHE_BYTES:
            self.cache = PieceIds(self.tokenizer)  # frequent pieces are soon back
        if text and text[0] not in " \n" and text[-1] not in " \n" and not any(x in text for x in UNEVEN):
            # Where single spaces and line breaks part the words, no piece crosses them, and a plain split does.
            found = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        else:
            found = self.pieces.findall(text)
        return b"".join(map(self.cache.__getitem__, found))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each worker process, so that later tasks find its pieces encoded."""
    return PieceEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole ``text``, append ``end_id`` and write the ids below ``path``, ascending by ``doc_id``.

    A null text counts as empty and so becomes the end id alone.  Documents with
    one id are all written, side by side.  An empty table gives files without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = array("I", [end_id]).tobytes()

    def start():
        encoder = _encoder(shared.value)

        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in rows:
                ids = np.frombuffer(encoder.encode(text or "") + end, "<i4")
                yield doc_id, len(ids), ids

        return run

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        map_rows(ordered, f"doc_id {id_type}, n_tokens int, ids array<int>", start)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``n_tokens``, ``ids``; unused columns are not read."""
    return spark.read.parquet(path)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per document its ``start`` (ids of all documents before it), ``n_tokens`` and the CRC-32 of its ids, from the files.

    Starts add up within each file, after the totals of the files before it, so
    no task sees more than one file.
    """
    source = read_token_files(spark, path)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, row, doc_id, ids = batch.columns
            values, bounds = np.asarray(ids.values, "<i4"), np.asarray(ids.offsets)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            columns = [file, row, doc_id, pa.array(np.diff(bounds), pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["file", "row", "doc_id", "n_tokens", "ids_crc32"])

    read = source.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "doc_id", "ids")
    counted = read.mapInArrow(sums, f"file string, row bigint, doc_id {id_type}, n_tokens bigint, ids_crc32 bigint")
    # One row per file; file names ascend as the documents do.
    totals = source.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    in_file = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.withColumn("inner", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
        .join(F.broadcast(files), "file")
        .select("doc_id", (F.col("file_start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
    )
