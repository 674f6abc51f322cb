"""PII detection by bootstrapping from the context of known identifiers.

Strictly formatted e-mail addresses, IP addresses, card and phone numbers are the seeds. The words
around them become context patterns, such as `call me _`. Patterns are scored by the share of their
identifiers that are known and of one kind, and identifiers by the confident patterns they occur in.
Each iteration over that graph adds identifiers, which support further patterns in the next, until
no new ones are found (Agichtein and Gravano, "Snowball", 2000).

Only built-in Spark expressions are used. Texts are scanned twice. Only mentions are shuffled,
unless the discovered spans are too large to broadcast, in which case texts are too. To handle skew,
frequent patterns and identifiers are aggregated before each shuffle and joined only to materialized
tables, where Spark can split skewed partitions.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    nullifzero,
    product,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from wickwork.llm.identifiers import (
    FORMATS,
    extract_candidate_identifiers,
    matches_kind_shape,
    extract_formatted_identifiers,
    may_contain_identifiers,
)
from wickwork.llm.rows import ROW, nest_rows, document_key, evaluate_once, unnest_rows
from wickwork.llm.spans import (
    drop_overlapping_spans,
    find_matches,
    replace_spans,
    prefix_scan,
)
from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import materialize

_LETTERS = r"\p{L}\p{N}"
_WORD = f"[{_LETTERS}]++"
_DEFAULT_KIND = "identifier"


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence thresholds and scoring parameters for bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its identifiers of that kind,
    divided by its identifier count plus the smoothing term `doubt`. Unknown identifiers are counted
    with weight `unknown_weight`. An identifier's confidence is the probability that at least one of
    its confident patterns is correct (noisy-OR). Iteration stops when no new identifiers are found,
    or after `passes` iterations if set.
    """

    passes: int | None = None
    min_pattern_confidence: float = 0.6
    min_instance_confidence: float = 0.85
    unknown_weight: float = 0.25
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `spans`: structs of `kind`, `start`, `end` and `discovered`, sorted by kind and start.

    Strict matches are always included, even where kinds overlap. A discovered identifier is
    included wherever it does not overlap a strict match, regardless of context. Discovery considers
    numbers, addresses and codes containing a digit. Matching is case-insensitive, and ties between
    kinds go to the name that sorts last.

    `seeds` optionally supplies known identifiers of any format, such as names, as rows of `kind`
    and `value`. A seed matches wherever its words occur consecutively, unless another span contains
    the match. A null kind defaults to "identifier" and a null value is ignored. A value with no
    letter or digit can never match and raises `ValueError`.

    Null and empty texts have no spans, and long texts are not truncated. Every input row is
    returned, so empty input gives empty output. Duplicate rows or passages do not affect
    confidence. An existing `spans` column is overwritten; all other columns are preserved.
    """
    return unnest_rows(_with_spans(docs, seeds, settings), "spans")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each detected span in `text` with a tag such as `<EMAIL>`.

    Null texts and texts without personal data are unchanged. All rows and columns are preserved and
    none are added, so names cannot collide. Other edge cases behave as in `find_personal_data`.
    """
    redacted = replace_spans(
        col(ROW)["text"],
        col("spans"),
        lambda s: format_string("<%s>", upper(s["kind"])),
    )
    annotated = _with_spans(docs, seeds, settings)
    return unnest_rows(annotated.withColumn(ROW, col(ROW).withField("text", redacted)))


def _with_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    seeds = None if seeds is None else _validate_seeds(seeds)
    mentions = materialize(_extract_mentions(docs))
    matches = (
        mentions.filter(isnull("kind"))
        .select("key", "instance", "start", "end")
        .join(_bootstrap_instances(mentions, seeds, settings), "instance")
        .select("key", "kind", "start", "end")
    )
    if seeds is not None:
        matches = matches.unionByName(_find_seed_mentions(docs, seeds))
    span = _make_sortable_span(struct("kind", "start", "end"), discovered=True)
    discovered_spans = materialize(matches.select("key", span.alias("span")))
    spans_by_doc = discovered_spans.groupBy("key").agg(
        collect_set("span").alias("discoveries")
    )

    strict_spans = transform(
        extract_formatted_identifiers(col("text")),
        lambda m: _make_sortable_span(m, discovered=False),
    )
    all_spans = concat("strict", coalesce("discoveries", array()))
    if seeds is not None:
        all_spans = _drop_contained_spans(all_spans)
    return (
        nest_rows(docs, key=document_key(), strict=strict_spans)
        .join(
            broadcast_if_small(spans_by_doc, at_most=discovered_spans.count()),
            "key",
            "left",
        )
        .select(
            ROW, transform(sort_array(all_spans), lambda s: s["span"]).alias("spans")
        )
    )


def _make_sortable_span(match: Column, discovered: bool) -> Column:
    """Wrap a span with a sort key that orders kinds as in `FORMATS`, with other kinds last."""
    kind_rank = nullifzero(array_position(lit(list(FORMATS)), match["kind"]))
    fields = (match[name].alias(name) for name in ("kind", "start", "end"))
    return struct(
        coalesce(kind_rank, lit(len(FORMATS) + 1)).alias("place"),
        struct(*fields, lit(discovered).alias("discovered")).alias("span"),
    )


def _drop_contained_spans(spans: Column) -> Column:
    """Drop discovered spans contained in another span. Expects `_make_sortable_span` structs."""

    def with_sort_key(item: Column) -> Column:
        span = item["span"]
        sort_keys = {
            "start": span["start"],
            "length": -span["end"],
            "loose": span["discovered"],
        }
        return struct(
            *(key.alias(name) for name, key in sort_keys.items()), item.alias("item")
        )

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(item: Column, index: Column) -> Column:
            extends_coverage = item["span"]["end"] > zeroifnull(
                get(max_ends, index - 1)
            )
            return extends_coverage | ~item["span"]["discovered"]

        return F.filter(sorted_spans, should_keep)

    def sweep_spans(sorted_spans: Column) -> Column:
        return evaluate_once(
            prefix_scan(sorted_spans["span"]["end"], greatest),
            lambda ends: drop_contained(sorted_spans, ends),
        )

    return evaluate_once(
        sort_array(transform(spans, with_sort_key))["item"], sweep_spans
    )


def _validate_seeds(seeds: DataFrame) -> DataFrame:
    """Drop null seed values, fill in null kinds and add `words`. Raise if a seed has no words."""
    kind = coalesce("kind", lit(_DEFAULT_KIND)).alias("kind")
    tokenized = seeds.dropna(subset="value").select(
        kind, "value", _words("value").alias("words")
    )
    tokenized = materialize(tokenized)
    if invalid_seed := tokenized.filter(size("words") == 0).first():
        raise ValueError(
            f"the seed {invalid_seed.value!r} has no letter or digit to be found by"
        )
    return tokenized


def _find_seed_mentions(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find seed mentions by joining the word n-grams of each seed length to the seeds."""
    lengths = [row[0] for row in seeds.select(size("words")).distinct().collect()]
    phrases = seeds.groupBy(lower(array_join("words", " ")).alias("phrase"))

    def build_ngrams(words: Column, length: Column) -> Column:
        def build_ngram(last_word: Column, start: Column) -> Column:
            tokens = transform(
                sequence(start, start + length - 1), lambda i: words[i]["value"]
            )
            bounds = words[start]["start"].alias("start"), last_word["end"].alias("end")
            return struct(lower(array_join(tokens, " ")).alias("phrase"), *bounds)

        return transform(F.slice(words, length, size(words)), build_ngram)

    def build_all_ngrams(words: Column) -> Column:
        return flatten(transform(lit(lengths or [1]), lambda n: build_ngrams(words, n)))

    ngrams = inline(evaluate_once(find_matches(col("text"), _WORD), build_all_ngrams))
    return (
        docs.select(document_key().alias("key"), ngrams)
        .join(broadcast_if_small(phrases.agg(F.max("kind").alias("kind"))), "phrase")
        .drop("phrase")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract strict matches and other candidates (null `kind`), with their context patterns."""
    text = col("text")
    matches = evaluate_once(
        extract_formatted_identifiers(text),
        lambda strict: concat(
            strict, drop_overlapping_spans(extract_candidate_identifiers(text), strict)
        ),
    )
    return (
        docs.filter(may_contain_identifiers(text))
        .select(document_key().alias("key"), inline(matches))
        .withColumn(
            "before", _words(lower(reverse(_text_prefix(reverse("before"), 2))))
        )
        .withColumn("after", _words(lower(_text_prefix(col("after"), 1))))
        .select(
            "key",
            "kind",
            "start",
            "end",
            lower("value").alias("instance"),
            _context_patterns(),
        )
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _text_prefix(text: Column, num_words: int) -> Column:
    """Return the text through its first `num_words` words, regardless of word length or spacing."""
    return regexp_extract(text, "^" + f"[^{_LETTERS}]*+[{_LETTERS}]*+" * num_words, 0)


def _context_patterns() -> Column:
    """Build patterns from a mention's previous word, previous two words and surrounding words."""
    second_last, last = (try_element_at("before", lit(index)) for index in (-2, -1))
    patterns = array(
        concat(last, lit(" _")),
        concat(second_last, lit(" "), last, lit(" _")),
        concat(last, lit(" _ "), get("after", 0)),
    )
    return array_compact(patterns).alias("patterns")


def _bootstrap_instances(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return `instance`, `kind` and `confidence` for the seeds and all bootstrapped identifiers."""
    seed_instances = mentions.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(lower("value"), "kind"))
    known_instances = materialize(
        seed_instances.dropna()
        .groupBy("instance")
        .agg(F.max("kind").alias("kind"), lit(1.0).alias("confidence"))
    )
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    for _ in count() if settings.passes is None else range(settings.passes):
        patterns = materialize(
            _select_confident_patterns(edges, known_instances, settings)
        )
        extracted = _extract_instances(edges, patterns, settings)
        new_instances = materialize(
            extracted.join(known_instances, "instance", "left_anti")
        )
        if new_instances.isEmpty():
            break
        known_instances = materialize(known_instances.unionByName(new_instances))
    return known_instances


def _select_confident_patterns(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    weight = when(isnull("kind"), settings.unknown_weight).otherwise(1.0)
    total_weight = F.sum(F.sum(weight)).over(Window.partitionBy("pattern"))
    confidence = _round_score(F.sum("confidence") / (total_weight + settings.doubt))
    return (
        edges.join(known_instances, "instance", "left")
        .groupBy("pattern", "kind")
        .agg(confidence.alias("trust"))
        .filter(col("trust") >= settings.min_pattern_confidence)
    )


def _extract_instances(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    confidence = _round_score(1 - product(1 - col("trust")))
    return (
        edges.join(patterns, "pattern")
        .filter(matches_kind_shape(col("instance"), col("kind")))
        .groupBy("instance", "kind")
        .agg(confidence.alias("confidence"))
        .filter(col("confidence") >= settings.min_instance_confidence)
        .groupBy("instance")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("instance", "best.*")
    )


def _round_score(score: Column) -> Column:
    """Round a score so that comparisons do not depend on floating-point summation order."""
    return F.round(score, 9)
