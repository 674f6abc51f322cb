"""Predefined jobs over a directory of `documents`, `labels`, `benchmark` and `embeddings` tables.

Each job applies one operator to a full table and reports on every row. Large outputs are replaced
with digests so that runs are cheap to compare.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from wickwork.llm.decontamination import Winnowing, find_contamination
from wickwork.llm.filter_audit import TableFilter, audit_orders, count_failures
from wickwork.llm.identifiers import FORMATS
from wickwork.llm.infill import InfillConfig, fill_in_middle, restore_text
from wickwork.llm.linear_models import LinearModel
from wickwork.llm.minhash import MinHash
from wickwork.llm.mixing import MixConfig, cyclic_weights, plan_mix, word_count
from wickwork.llm.near_duplicates import group_near_duplicates
from wickwork.llm.neighbours import search_neighbours
from wickwork.llm.packing import chunk_documents, pack_chunks, count_packing_groups
from wickwork.llm.personal_data import find_personal_data
from wickwork.llm.quality import grade_documents, quality_weight, train_quality_model
from wickwork.llm.rows import utf8
from wickwork.llm.sharding import assign_shards
from wickwork.llm.token_files import read_token_files, write_token_files
from wickwork.llm.tokens import default_tokenizer_path
from wickwork.llm.toxicity import toxicity_score, train_toxicity_model
from wickwork.sources.scratch import materialize, new_scratch_path

SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_GRADE = 1
TRAINING_MIX = MixConfig(budget=1.5, max_epochs=2)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB, unless the session already sets a limit.

    A task holds several off-heap copies of a batch. At Spark's default of 64 MB, these use more
    memory than any operator here.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply `limit_arrow_batch_size` and read `<name>.parquet`, a file or a directory."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_quality_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train a model with grades 0 (low quality), 1 (good but toxic) and 2 (good and non-toxic).

    The 20% holdout set is excluded from training, so it can evaluate any job that uses the model.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    return train_quality_model(
        docs, labels.filter(~_is_holdout()).withColumn("grade", grade), grades=3
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, and count and hash its strict matches."""

    def format_spans(spans: Column) -> Column:
        fields = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(fields, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda s: s["kind"] == kind)).cast("long")

    strict_spans = F.filter("spans", lambda span: ~span["discovered"])
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in FORMATS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        docs, default_tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(checksummed, SEQUENCE_TOKENS, count_packing_groups(docs))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    return docs.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        toxicity_score(col("text"), model).alias("score"),
    ).withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with at least 80% word bigram similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, MinHash(shingle_words=2, similarity=0.8))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents with `build_quality_model`; `kept` flags those unlikely to be low quality."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = grade_documents(
        docs, build_quality_model(spark, data_dir), min_grade=MIN_QUALITY_GRADE
    )
    return graded.drop("text").withColumn("held_out", _is_holdout())


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row counts and return each one's shard and slot."""
    doc_metadata = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(utf8("text")).cast("long") + 1).alias("size"),
            crc32(utf8("text")).alias("text_crc32"),
        )
    )
    return assign_shards(
        doc_metadata, 16, order=list(map(col, doc_metadata.columns))
    ).select(
        *doc_metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a 150% mix, capped at two epochs per source.

    Partial epochs favour documents scored higher by the model from `build_quality_model`.
    """
    model = build_quality_model(spark, data_dir)
    doc_stats = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            word_count(col("text")).alias("size"),
            quality_weight(col("text"), model, MIN_QUALITY_GRADE).alias("quality"),
        )
    )
    weights = cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    plan = plan_mix(
        doc_stats, weights, TRAINING_MIX, size=col("size"), quality=col("quality")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "quality",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and checksum each document's token ids."""
    path = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, default_tokenizer_path(), end_id=2)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle and hash each document's output and restored text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs, InfillConfig(unit="line", seed=7)).select(
        "doc_id",
        col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


INFILLED_DOCUMENTS_SQL = r"""
WITH cut AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256(concat('7:', doc_id)), 8 * i + 1, 8))::BIGINT
            FOR i IN range(4)] AS h,
           list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS ends
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
parts AS (
    SELECT *, coalesce(array_to_string(lines[1:ends[1]], ''), '') AS prefix,
           coalesce(array_to_string(lines[ends[1] + 1:ends[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[ends[2] + 1:], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM cut)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark word 10-grams, or whole items if shorter."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return find_contamination(docs, items, Winnowing(window_words=10)).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_NORMALIZED_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, width, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)])
               AS phrase
    FROM (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark)
    WHERE width > 0),
phrases AS (
    SELECT number, unnest(range(len(words) - width + 1)) AS place,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT number, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT number, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (number)
GROUP BY number, doc_id, n_words
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows removed per language at each step of all 120 orderings of five cleaning filters.

    A text fails A if it is short, B if it has few distinct words, C if it has many uppercase
    letters, D if it contains a symbol, and E if it duplicates a text with a smaller id.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("long")
    filters = {
        "A": size(words) < 200,
        "B": 2 * size(array_distinct(words)).cast("long") < size(words),
        "C": 100 * uppercase_count > 3 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": TableFilter.REPEATED_TEXT,
    }
    classes = labels.selectExpr("doc_id", "quality = 1 AS good", "toxic = 1 AS toxic")
    counts = count_failures(docs, filters, coalesce("lang", lit("")), classes)
    audit = audit_orders(counts, list(filters)).drop("filter")
    return audit.withColumn("filter_order", array_join("filter_order", ""))


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
    WHERE NOT contains(filter_order, letter)),
judged AS (
    SELECT coalesce(lang, '') AS part, quality, toxic, concat(
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', ''),
               if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM (SELECT doc_id, lang, coalesce(text, '') AS whole,
                 regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words FROM documents)
    LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           [n FOR n IN range(1, 6) IF contains(failed, filter_order[n])][1] AS removed_at
    FROM judged, orders, range(1, 6) AS t(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INTEGER AS step,
       count(*) FILTER (removed_at IS NULL OR removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (fails AND removed_at < step) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, steps.step, letter
"""


def _is_holdout() -> Column:
    """Flag a deterministic 20% of ids. Rows with a null id have no label and are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
