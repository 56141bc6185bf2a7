"""Writing token ids to Huffman-coded files and reading them back.

The files hold the documents in order of their ids, as Parquet rows of about a quarter of a
million token ids each: ``part`` and ``first`` (where the row lies in the order), ``doc_ids``,
``counts`` (token ids of each document), ``bits`` (their codes) and ``checkpoints`` (the bit
offset of every 256th id, so that a reader can begin at any of them).  The ``codes`` table next
to them has the code length of each id, from its count in all documents; it fixes the code.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.huffman import Codebook, code_lengths
from tallyroll.llm.pieces import CLASS_OF, LETTER, MAX_PIECES, OTHER, SPACE, PieceEncoder, endings
from tallyroll.llm.spans import text_parts
from tallyroll.llm.tables import read_table, scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
CODE_BITS = 18
ROW_IDS = 1 << 18
_LINE_PIECES = 256
#: Pieces remembered where ids are only counted, beside other work in the same process.
_COUNTED_PIECES = 400_000
#: Bytes of text whose ids are counted at once: each takes some fifty bytes of memory meanwhile.
_COUNTED_BYTES = 1 << 19

_LOWER = np.array([ord(chr(c).lower()) if ord(chr(c).lower()) < 256 else c for c in range(256)], np.uint8)


def cut_words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut Latin-1 texts, in lower case, into runs of letters, single digits, runs of other
    signs and English endings; white space is dropped."""
    data = _LOWER[data]
    kinds = CLASS_OF[data]
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = (kinds[1:] != kinds[:-1]) | ((kinds[1:] != LETTER) & (kinds[1:] != OTHER))
    first[begins] = True
    quotes, lengths = endings(data, np.flatnonzero((data == ord("'")) & first[:-1]), begins)
    first[quotes + 1] = False
    first[quotes + lengths] = True
    starts = np.flatnonzero(first[:-1])
    ends = np.append(starts[1:], len(data))
    words = kinds[starts] != SPACE
    return data, starts[words], ends[words]


@lru_cache(maxsize=2)
def _loaded(tokenizer_file: str, most_pieces: int = MAX_PIECES) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file)
    known = json.loads(tokenizer_file)
    marks = tuple(t["content"] for t in known["added_tokens"])

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Many pieces in one text are cheaper than many texts.  Where an id's characters lie in
        # the text tells its piece; a piece of white space has no ids.
        ids, counts = [], []
        for i in range(0, len(pieces), _LINE_PIECES):
            group = pieces[i : i + _LINE_PIECES]
            line = tokenizer.encode(" ".join(group), add_special_tokens=False)
            ids.append(np.array(line.ids, np.int32))
            ends = np.cumsum([len(piece) + 1 for piece in group])
            places = np.fromiter((start for start, _ in line.offsets), np.int64, len(ids[-1]))
            counts.append(np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(group)))
        return np.concatenate(ids), np.concatenate(counts)

    return PieceEncoder(cut_words, lambda text: [p for p in re.split("[ \n]+", text) if p], encode, marks, most_pieces)


def id_type(tokenizer_file: str) -> str:
    """The smallest numpy type for all ids of the tokenizer."""
    known = json.loads(tokenizer_file)
    most = max([END_ID, *known["model"]["vocab"].values(), *(t["id"] for t in known["added_tokens"])])
    return "<u2" if most < 1 << 16 else "<u4"


def token_ids(docs: DataFrame, tokenizer_file: str, id_column: str, text_column: str) -> DataFrame:
    """doc_id and ids: each document's token ids and the end id, as integers of ``id_type``."""
    kind = id_type(tokenizer_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = _loaded(tokenizer_file).encode([t or "" for t in texts.to_pylist()])
        ends = np.cumsum(counts)
        closed = np.insert(ids, ends, END_ID).astype(kind)
        cuts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
        return pa.array([closed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), encode(F.col(text_column)).alias("ids"))


def token_counter(tokenizer_file: str):
    """A column function from text to the number of its token ids, without the end id; null
    counts as empty text."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(tokenizer_file, _COUNTED_PIECES)
        for texts in batches:
            counts = [np.zeros(0, np.int64)]
            for part in text_parts(texts, _COUNTED_BYTES):
                counts.append(pieces.encode([t or "" for t in part])[1])
            yield pa.array(np.concatenate(counts), pa.int64())
        # The worker may go on to tasks of other jobs, which need the memory.
        pieces.forget()
        pa.default_memory_pool().release_unused()

    return count


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in the folder given, or in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _count_ids(kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                more = np.bincount(np.frombuffer(ids, kind), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], ["id", "count"])

    return count


def write_token_files(tokens: DataFrame, kind: str, path: str) -> None:
    """Write ``tokens`` (doc_id and ids, as integers of numpy's type ``kind``) under ``path``, in
    order of doc_id, nulls first."""
    spark = tokens.sparkSession
    tokens.write.option("compression", "zstd").parquet(f"{path}/ids")
    tokens = spark.read.schema(tokens.schema).parquet(f"{path}/ids")
    # One row for each id of the vocabulary at most.
    counted = tokens.mapInArrow(_count_ids(kind), "id int, count long").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["count"]
    lengths = code_lengths(counts, max(CODE_BITS, int(len(counted)).bit_length() + 1))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    codebook = Codebook(lengths)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, texts, held, width = [], [], 0, np.dtype(kind).itemsize

        def row() -> pa.RecordBatch:
            bits, checkpoints = codebook.encode(np.frombuffer(b"".join(texts), kind).astype(np.int64))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "first": first, "doc_ids": doc_ids, "counts": [len(t) // width for t in texts], "bits": bits, "checkpoints": checkpoints.tolist()}],
                schema,
            )

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // width
                if held >= ROW_IDS:
                    yield row()
                    first, doc_ids, texts, held = first + held, [], [], 0
        if doc_ids:
            yield row()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", longs), ("counts", longs), ("bits", pa.binary()), ("checkpoints", longs)])
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part int, first long, doc_ids array<long>, counts array<long>, bits binary, checkpoints array<long>").write.parquet(f"{path}/rows")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian 32-bit integers)."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.uint8)
    lengths[codes["id"]] = codes["bits"]
    rows = spark.read.parquet(f"{path}/rows")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each task that wrote.
    parts = rows.groupBy("part").agg(F.max(F.col("first") + size).alias("ids")).toPandas().sort_values("part")
    before = dict(zip(parts["part"].tolist(), (parts["ids"].cumsum() - parts["ids"]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = Codebook(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                counts = np.array(row["counts"].as_py(), np.int64)
                ids = codebook.decode(row["bits"].as_py(), row["checkpoints"].values.to_numpy(), int(counts.sum())).astype("<u4")
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array(starts + before[row["part"].as_py()] + row["first"].as_py(), pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return rows.mapInArrow(read, "doc_id long, start long, ids binary")


def store_tokens(docs: DataFrame, tokenizer_file: str, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode documents, write their ids under ``path`` (a new folder) and read them back.

    A null text counts as empty and has the end id alone.  Repeated rows are written as often as
    they occur; other columns are not read.
    """
    write_token_files(token_ids(docs, tokenizer_file, id_column, text_column), id_type(tokenizer_file), path)
    return read_token_files(docs.sparkSession, path)


def store_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files, how many they are, and their checksum,
    taken from the files."""
    read = store_tokens(read_table(spark, folder, "documents"), read_tokenizer(tokenizer_dir), scratch_path(spark, "token-files"))
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
