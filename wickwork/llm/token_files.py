"""Write a corpus as seekable token files, and read back all or some of its documents.

    corpus/part-0000003-0000000-<attempt>.zst   consecutive documents; see `seekable`
    corpus/manifest/                            Parquet: each file's doc ids and first token offset

Tasks stream directly to the shared directory, using file names unique to each attempt. Files are
committed only by the manifest, which is written last, so a failed or retried task cannot corrupt
the corpus.
"""

import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from wickwork.llm.ordering import with_exclusive_prefix_sums
from wickwork.llm.rows import slices, utf8
from wickwork.llm.seekable import TokenReader, TokenWriter
from wickwork.llm.tokens import make_document_encoder, encodable_text
from wickwork.session import get_shuffle_partitions
from wickwork.sources.filesystem import Folder
from wickwork.sources.scratch import materialize

_MANIFEST = "manifest"
_BUFFER_BYTES = 1 << 22
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class _FileLayout(NamedTuple):
    folder: str
    id_width: int
    tokens_per_file: int
    documents_per_file: int


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    tokens_per_file: int = 1 << 28,
    documents_per_file: int = 1 << 18,
) -> None:
    """Tokenize each row's full text, append `end_id`, and write in ascending `doc_id` order.

    `path` must be new or empty, on a file system accessible to both Spark and Arrow. Null or empty
    text is written as just `end_id`. Rows with a null id come first. Rows with duplicate ids are
    all written, ordered by text hash.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_width = 2 if max_token_id < 1 << 16 else 4
    layout = _FileLayout(folder.uri, id_width, tokens_per_file, documents_per_file)
    encode = make_document_encoder(spark, tokenizer_path, end_id)

    files = materialize(
        docs.select(
            col("doc_id").cast("long"),
            xxhash64(utf8("text")).alias("text_hash"),
            spark_partition_id().alias("split"),
            encodable_text(),
        )
        .repartitionByRange("doc_id", "text_hash", "split")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            lambda batches: _write_partition(encode(batches), layout),
            "file string, n_tokens long, doc_ids array<long>",
        )
    )
    manifest = with_exclusive_prefix_sums(files, [], ["file"], ["n_tokens"])
    manifest.withColumnRenamed("n_tokens_before", "start").write.parquet(
        folder.path_of(_MANIFEST)
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read documents as `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    If `doc_ids`, a DataFrame with a `doc_id` column, is given, only those documents' frames are
    fetched; unknown and null ids are ignored. Every frame read is validated, and a corrupt frame
    fails the job.
    """
    folder = Folder(spark, path)
    files = spark.read.parquet(folder.path_of(_MANIFEST))
    if doc_ids is None:
        requests = files.select(
            "file", "start", lit(None).cast("array<int>").alias("frames")
        )
    else:
        requests = (
            files.select(
                "file", "start", posexplode("doc_ids").alias("frame", "doc_id")
            )
            .join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
            .groupBy("file", "start")
            .agg(sort_array(collect_list("frame")).alias("frames"))
        )
    uri = folder.uri
    return requests.repartition(
        max(1, min(files.count(), get_shuffle_partitions(spark)))
    ).mapInArrow(
        lambda batches: _read_requests(batches, uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], layout: _FileLayout
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition to as many files as needed, yielding one metadata row per file."""
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()) for batch in batches
    )
    for file_index, first_doc in enumerate(documents):
        name = f"part-{TaskContext.get().partitionId():07}-{file_index:07}-{uuid4().hex}.zst"
        fs, folder = _resolve_filesystem(layout.folder)
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{name}", None, _BUFFER_BYTES) as sink:
            writer = TokenWriter(sink, layout.id_width)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, np.frombuffer(ids, "<u4"))
                if (
                    writer.n_tokens >= layout.tokens_per_file
                    or len(writer.doc_ids) >= layout.documents_per_file
                ):
                    break
            writer.finish()
        doc_ids = pa.array([writer.doc_ids], pa.list_(pa.int64()))
        yield pa.record_batch(
            {"file": [name], "n_tokens": [writer.n_tokens], "doc_ids": doc_ids}
        )


def _read_requests(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for batch in batches:
        for name, start, frames in zip(*batch.columns):
            with fs.open_input_file(f"{folder}/{name}") as source:
                if frames.is_valid:
                    yield from _read_frames(
                        TokenReader(source), start.as_py(), frames.values
                    )
                else:
                    reader = TokenReader(io.BufferedReader(source, _BUFFER_BYTES))
                    all_frames = pa.array(range(len(reader.doc_ids)))
                    yield from _read_frames(reader, start.as_py(), all_frames)


def _read_frames(
    reader: TokenReader, start: int, frames: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in slices(frames):
        frame_indices = chunk.to_pylist()
        ids = [reader.read(frame) for frame in frame_indices]
        columns = [
            [reader.doc_ids[frame] for frame in frame_indices],
            start + reader.starts[frame_indices],
            [len(document) for document in ids],
            [document.astype("<u4").tobytes() for document in ids],
        ]
        yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping `s3a` and `s3n` to `s3`."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
