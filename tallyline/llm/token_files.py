"""Token ids of documents as flat files of unsigned integers.

A folder holds, for each part, one file with the ids of its documents one
after the other and one with 64-bit offsets, which count from the first
document of the first part.  Documents are in ascending order of their ids.
A small Parquet table, ``index``, lists the files of the parts with the
documents in them; only files named there count, so a task that ran twice
does no harm.  Reading maps the files into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.byte_bpe import SPLIT_PATTERN, rank_file
from tallyline.llm.packing import encoding, id_type
from tallyline.llm.tables import read
from tallyline.session import exists, file_system, new_folder, shared_root

TOKENS_A_BATCH = 1 << 21


def _new_file(folder: str, kind: str, part: int) -> tuple[str, pa.NativeFile]:
    """An open file of ``folder`` with a name that no other attempt uses, and that name."""
    files, path = file_system(folder)
    files.create_dir(path)
    name = f"{kind}-{part:05d}-{uuid.uuid4().hex[:12]}.bin"
    return name, files.open_output_stream(f"{path}/{name}")


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """The numbers of a file, mapped into memory where the file system is mounted."""
    files, path = file_system(folder)
    source = pa.memory_map(f"{path}/{name}") if isinstance(files, fs.LocalFileSystem) else files.open_input_file(f"{path}/{name}")
    return np.frombuffer(source.read_buffer(), dtype=kind)


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> None:
    """Encode all texts, end each with ``end_id`` and write them to ``folder``, which must not exist.

    Executors must reach ``folder``.  A null or empty text is its end id alone.
    Rows with null or repeated ids are written like any other; nulls come
    first, and rows of one id follow in an order that depends on their texts.
    Ids take two bytes each where the vocabulary allows it and four otherwise.
    An empty table gives an index without parts.
    """
    if exists(folder):
        raise FileExistsError(folder)
    shared_root(documents.sparkSession)
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file(ranks_path))
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    in_order = source.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))

    def write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, lengths, out = TaskContext.get().partitionId(), [], [], None
        encoder = encoding(ranks.value, pattern)
        kind = id_type(max(encoder.max_token_value, end_id))
        for batch in batches:
            if out is None and batch.num_rows:
                name, out = _new_file(folder, "tokens", part)
            ids.append(batch.column(0))
            for text in batch.column(1):
                tokens = np.append(encoder.encode_to_numpy(text.as_py() or "", disallowed_special=()), end_id).astype(kind)
                out.write(tokens.tobytes())
                lengths.append(len(tokens))
        if out is not None:
            out.close()
            held = pa.chunked_array(ids).combine_chunks()
            listed = pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held)
            columns = [pa.array([part]), pa.array([name]), pa.array([kind]), pa.array([sum(lengths)]), listed, pa.array([np.array(lengths, "<i8").tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "tokens_file", "kind", "n_tokens", "ids", "lengths"])

    empty = source.select(
        F.lit(0).cast("long").alias("part"), F.lit("").alias("tokens_file"), F.lit("").alias("kind"), F.lit(0).cast("long").alias("n_tokens"), F.array("id").alias("ids"), F.lit(b"").alias("lengths")
    )
    parts = in_order.mapInArrow(write_ids, empty.schema).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))  # a row per part

    def write_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for part, base, lengths in zip(batch["part"].to_pylist(), batch["base"].to_pylist(), batch["lengths"], strict=True):
                ends = base + np.cumsum(np.frombuffer(lengths.as_buffer(), "<i8"))
                name, out = _new_file(folder, "offsets", part)
                out.write(np.append(base, ends).astype("<u8").tobytes())
                out.close()
                names.append(name)
            kept = [c for c in batch.schema.names if c != "lengths"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names, pa.string())], [*kept, "offsets_file"])

    placed = parts.join(F.broadcast(bases), "part")
    index = placed.drop("lengths").withColumn("offsets_file", F.lit(""))
    placed.mapInArrow(write_offsets, index.schema).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of :func:`write_token_files`: its id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` the
    end id too, and ``ids`` are little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in enumerate(batch.select(["tokens_file", "offsets_file", "kind"]).to_pylist()):
                tokens, offsets = _mapped(folder, part["tokens_file"], part["kind"]), _mapped(folder, part["offsets_file"], "<u8").astype(np.int64)
                documents, local, first = batch["ids"][row].values, offsets - offsets[0], 0
                while first < len(documents):
                    last = max(first + 1, int(np.searchsorted(local, local[first] + TOKENS_A_BATCH, "right")) - 1)
                    held = tokens[local[first] : local[last]].astype("<u4")
                    ends = pa.array((local[first : last + 1] - local[first]) * 4, pa.int64())
                    ids = pa.Array.from_buffers(pa.large_binary(), last - first, [None, ends.buffers()[1], pa.py_buffer(held)])
                    columns = [documents.slice(first, last - first), pa.array(offsets[first:last]), pa.array(np.diff(offsets[first : last + 1])), ids.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, [id_col, "start", "n_tokens", "ids"])
                    first = last

    schema = index.select(F.explode("ids").alias(id_col), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).schema
    dealt = index.select("tokens_file", "offsets_file", "kind", "ids").repartition(max(1, index.count()))  # a task for each part
    return dealt.mapInArrow(read_parts, schema)


def stored_tokens_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in files written for all documents, and their checksum, as read back."""
    folder = new_folder(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
