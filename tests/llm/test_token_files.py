import io
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.building import settings
from tests.llm.corpus import (
    make_df,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wickwork.llm.seekable import CorruptTokenFile, TokenReader, TokenWriter
from wickwork.llm.token_files import read_token_files, write_token_files
from wickwork.llm.tokens import default_tokenizer_path


def serialize_token_file(documents, id_width=2):
    writer = TokenWriter(sink := io.BytesIO(), id_width)
    for doc_id, ids in documents:
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return sink.getvalue()


@pytest.mark.parametrize("id_width", [2, 4])
def test_token_file_round_trips(id_width):
    documents = [(None, [1]), (-3, []), (2**62, [256**id_width - 1, 0, 7])]
    reader = TokenReader(io.BytesIO(serialize_token_file(documents, id_width)))
    assert [
        (doc_id, list(reader.read(n))) for n, doc_id in enumerate(reader.doc_ids)
    ] == documents


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Deliberately corrupt the file, first by changing a token and then by truncating either end.
    valid_bytes = serialize_token_file([(1, [0x4141, 0x4242]), (2, [5, 6])])
    reader = TokenReader(io.BytesIO(valid_bytes.replace(b"AABB", b"AACC")))
    assert list(reader.read(1)) == [5, 6]
    with pytest.raises(CorruptTokenFile, match="checksum"):
        reader.read(0)
    for truncated in (valid_bytes[:-1], valid_bytes[:3], valid_bytes[-12:]):
        with pytest.raises(CorruptTokenFile):
            TokenReader(io.BytesIO(truncated))


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path):
    rng = random.Random(13)
    output_dir = tmp_path / "token files"
    rows = [
        (n, random_text(rng, rng.randint(1, 80))) for n in rng.sample(range(500), 300)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(make_df(spark, rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            docs, str(output_dir), default_tokenizer_path(), 2, tokens_per_file=2000
        )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = Counter((doc_id, reference_token_ids(text, 2)) for doc_id, text in rows)
    assert Counter((r.doc_id, r.ids) for r in actual) == expected
    assert [r.doc_id for r in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [r.start for r in actual] == [
        0,
        *accumulate(r.n_tokens for r in actual[:-1]),
    ]

    files = sorted(output_dir.glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 8
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        r.ids for r in actual
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), default_tokenizer_path(), 2)


def test_reads_only_requested_frames_of_committed_files(spark, tmp_path):
    write_token_files(
        make_df(spark, enumerate("abc")),
        str(tmp_path),
        default_tokenizer_path(),
        70_000,
    )
    [file] = tmp_path.glob("*.zst")
    # Simulate a corrupt frame for the first document and a partial file left by a failed task.
    file.write_bytes(b"?" + file.read_bytes()[1:])
    (tmp_path / "part-0000000-0000000-lost.zst").write_bytes(b"half")

    requested_ids = make_df(spark, [(2,), (2,), (8,), (None,)], "doc_id long")
    actual = read_token_files(spark, str(tmp_path), requested_ids).collect()
    assert list(map(tuple, actual)) == [(2, 4, 2, reference_token_ids("c", 70_000))]
    with pytest.raises(PythonException, match="CorruptTokenFile"):
        read_token_files(spark, str(tmp_path)).collect()
