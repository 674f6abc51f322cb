"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns, regardless of their names. All stages process
texts without truncation and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, struct, to_json, xxhash64

from wickwork.llm.mixing import cyclic_weights, mix_sources, word_count
from wickwork.llm.near_duplicates import drop_near_duplicates
from wickwork.llm.packing import (
    chunk_distinct_documents,
    pack_epochs,
    count_packing_groups,
)
from wickwork.llm.personal_data import redact_personal_data
from wickwork.llm.quality import quality_weight
from wickwork.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    MIN_QUALITY_GRADE,
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    limit_arrow_batch_size,
    build_quality_model,
    read_corpus_table,
)
from wickwork.llm.rows import nest_rows, unnest_rows
from wickwork.llm.tokens import default_tokenizer_path
from wickwork.llm.toxicity import drop_toxic, train_toxicity_model
from wickwork.session import build_session
from wickwork.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)
from wickwork.sources.store import Store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Scores depend only on the text, so duplicate rows are all kept or all dropped. Null text is
    scored as an empty string. A score of exactly 0.5 counts as toxic.
    """
    train_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(train_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster.

    Clusters are linked by at least 80% similarity of five-word shingles. Identical rows collapse
    to one. Texts with no words never match another document.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` if the column exists.

    All rows are preserved, duplicates are redacted identically, and null text stays null.
    """
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, then resample to the source weights 5, 2, 1, ...

    A quality model is trained on the labels in `sf_dir`, and documents scoring below 0.5 are
    dropped. The rest are sampled to 150% of their total word count, weighted by quality score.
    Upsampled copies keep their ID, and duplicate rows are sampled together. The null source is
    ordered last, and texts with no words are excluded.
    """
    text = col("text")
    quality = quality_weight(
        text, build_quality_model(spark, sf_dir), MIN_QUALITY_GRADE
    )
    key_cols = {name: col(name) for name in ("doc_id", "source")}
    scored_df = materialize(
        nest_rows(docs, **key_cols, size=word_count(text), quality=quality)
    )
    weights = cyclic_weights(scored_df, SOURCE_WEIGHTS)
    filtered_df = scored_df.filter("quality >= 0.5")
    mixed_df = mix_sources(
        filtered_df, weights, TRAINING_MIX, size=col("size"), quality=col("quality")
    )
    return unnest_rows(mixed_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into training sequences.

    Returns one row per `doc_id`, `epoch` and `piece`, with its token `ids` and sequence position.
    Each copy of a document belongs to a separate epoch, and no sequence spans epochs. Null text is
    packed as just the end token. Ties between equal-length chunks are broken by ID.
    """
    limit_arrow_batch_size(spark)
    chunks_df = chunk_distinct_documents(
        docs, default_tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    packed_df = pack_epochs(chunks_df, SEQUENCE_TOKENS, count_packing_groups(docs))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, lambda: stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> Store:
    """Like `run`, but persist each stage's output under its name and return the store.

    An interrupted job resumes after its last completed stage. The store is a subdirectory of
    `output` keyed by input checksums, so changing the documents or labels triggers a full rerun.
    """
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    store = Store(
        spark, f"{output}/input-{_compute_checksum(docs)}-{_compute_checksum(labels)}"
    )
    for name, stage in STAGES:
        table = store.table(name)
        if not table.exists():
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return store


def _compute_checksum(rows: DataFrame) -> str:
    """Return a checksum of all rows, including duplicates, independent of order or partitioning."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
    return f"{int(rows.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where results are kept; give the same folder to resume"
    )
    args = parser.parse_args()
    store = run_resumably(build_session(wide_rows=True), args.tables, args.output)
    for name, _ in STAGES:
        print(f"{store.path}/{name}: {store.table(name).read().count():,} rows")


if __name__ == "__main__":
    main()
