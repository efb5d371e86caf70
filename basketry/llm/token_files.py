"""Token sequences of equal length in Arrow stream files.

Documents are ordered by id, encoded, closed with an end token and cut into
sequences of one length that run on over document borders.  Each task writes two
Arrow stream files: one of fixed-size lists (ids and a mask that is true where
a token stands, so only a file's last sequence has empty places) and one that
names the documents inside.  The values of a fixed-size list lie side by side,
so a mapped file gives any sequence without reading or copying the others.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.encoding import encoder, tokenizer_file
from basketry.llm.shared import read_table, stored
from basketry.session import scratch_dir

#: Sequences in one record batch of a file.
BATCH_SEQUENCES = 512

_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
_MANIFEST = "part int, file string, documents long, tokens long"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a location as Spark writes it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def sequence_schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                      ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """One batch of whole sequences; the last is filled up with zeros that the mask marks."""
    length = schema.field("ids").type.list_size
    mask = np.ones(-(-len(ids) // length) * length, bool)
    mask[len(ids):] = False
    ids = np.concatenate([ids, np.zeros(len(mask) - len(ids), ids.dtype)])
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), length)
                            for x in (ids, mask)], schema=schema)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      length: int = 1024) -> DataFrame:
    """Write the ids of all texts under ``folder``; return one row per file, in order.

    A null text is empty and gives only the end token; null ids come first, and
    rows with one id follow each other in the order of their texts.  Other
    columns are left out.  A task that runs again writes new files, and only
    those that the returned table names count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer)
        schema, room = sequence_schema(length, encode.dtype), length * BATCH_SEQUENCES
        store, at = _place(folder)
        name, end = uuid.uuid4().hex, np.array([end_id], encode.dtype)
        documents = tokens = 0
        store.create_dir(at, recursive=True)
        with (store.open_output_stream(f"{at}/{name}.sequences.arrow") as a,
              store.open_output_stream(f"{at}/{name}.documents.arrow") as b,
              pa.ipc.new_stream(a, schema) as sequences,
              pa.ipc.new_stream(b, _DOCUMENTS) as index):
            held, waiting = [], 0
            for batch in batches:
                counts = []
                for ids in encode.encode(x.as_py() for x in batch.column("text")):
                    held += [ids, end]
                    counts.append(len(ids) + 1)
                    waiting += len(ids) + 1
                    if waiting >= room:
                        flat = np.concatenate(held)
                        full = waiting - waiting % room
                        for i in range(0, full, room):
                            sequences.write_batch(_sequences(flat[i:i + room], schema))
                        held, waiting = [flat[full:]], waiting - full
                index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64())],
                                                  schema=_DOCUMENTS))
                documents += len(counts)
                tokens += sum(counts)
            if waiting:
                sequences.write_batch(_sequences(np.concatenate(held), schema))
        if documents:
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                   "file": [name], "documents": [documents], "tokens": [tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, _MANIFEST), "token-manifest")


def open_sequences(path: str) -> pa.Table:
    """Map a local sequence file; slices of the result point into the file."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files back, one row per document in file order.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (unsigned, over the ids as little-endian 32-bit integers).
    Sequences are read batch by batch, so memory does not grow with the file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _place(folder)
        for row in (x for batch in batches for x in batch.to_pylist()):
            with (store.open_input_stream(f"{at}/{row['file']}.sequences.arrow") as a,
                  store.open_input_stream(f"{at}/{row['file']}.documents.arrow") as b):
                flat = (_tokens(x) for x in pa.ipc.open_stream(a))
                left, start = np.empty(0, "<u4"), row["before"]
                for docs in pa.ipc.open_stream(b):
                    starts, sums = [], []
                    for need in docs.column("n_tokens").to_pylist():
                        starts.append(start)
                        start, crc = start + need, 0
                        while need:
                            if not len(left):
                                left = next(flat)
                            crc = zlib.crc32(left[:need], crc)
                            need, left = need - len(left[:need]), left[need:]
                        sums.append(crc)
                    yield pa.record_batch({"doc_id": docs.column("doc_id"), "start": pa.array(starts, pa.int64()),
                                           "n_tokens": docs.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    files = files.repartition(max(1, manifest.count()))  # a task for each file
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    """The ids where the mask is set, as little-endian 32-bit integers."""
    ids, mask = (batch.column(x).flatten().to_numpy(zero_copy_only=False) for x in ("ids", "mask"))
    return (ids if mask.all() else ids[mask]).astype("<u4")


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write every document's tokens to sequence files and report them as read back."""
    folder = scratch_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, root, "documents"), folder,
                                 tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id)
    return read_token_files(manifest, folder)
