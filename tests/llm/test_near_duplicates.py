import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)
from wickwork.llm.components import find_connected_components
from wickwork.llm.crowds import TaskSizes, assign_tiles, link_candidate_groups
from wickwork.llm.minhash import MinHash
from wickwork.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wickwork.llm.tiles import RankedSets

BIGRAM_MINHASH = MinHash(shingle_words=2)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(num_nodes, edges):
    components = [{n} for n in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return components


def brute_force_near_duplicates(rows, width):
    sets = [get_shingles(text, width) for _, text in rows]

    def is_similar(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap)

    edges = [pair for pair in combinations(range(len(rows)), 2) if is_similar(*pair)]
    result = Counter()
    for (doc_id, _), shingles, group in zip(
        rows, sets, reference_components(len(rows), edges)
    ):
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        result[doc_id, len(shingles), min_doc_id, doc_id == min_doc_id] += 1
    return result


@pytest.fixture(scope="module")
def corpus():
    """Documents with a near-threshold cluster, an edit chain, a shared passage, duplicates and edge cases."""
    rng = random.Random(11)

    def replace_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            random_words(rng, 1)[0] if n in positions else word
            for n, word in enumerate(words)
        ]

    cluster_base = random_words(rng, 100)
    chain = [random_words(rng, 100)]
    passage = random_words(rng, 80)
    for _ in range(60):
        chain.append(replace_words(chain[-1], 2))
    texts = [replace_words(cluster_base, rng.randint(0, 9)) for _ in range(150)] + chain
    texts += [passage + random_words(rng, rng.randint(3, 60)) for _ in range(60)]
    texts = [" ".join(text) for text in texts] + [
        random_text(rng, 50) for _ in range(50)
    ]
    texts += ["Same  Words\nagain", "same words again"] * 20 + [
        "École one",
        "école one",
        "ONE",
    ]
    texts += ["a b c d e f", "a b c d e", "p q r s t", "p q r s", "a row without an id"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_groups_match_brute_force(spark, corpus):
    result = group_near_duplicates(make_df(spark, corpus), MinHash(shingle_words=2))
    assert Counter(map(tuple, result.collect())) == brute_force_near_duplicates(
        corpus, 2
    )


def test_groups_match_brute_force_when_task_limits_are_exceeded(
    spark, corpus, as_if_large
):
    tiny_task_sizes = TaskSizes(
        list_members=5, block_members=25, block_shingles=2000, links=60
    )
    result = group_near_duplicates(
        make_df(spark, corpus), MinHash(shingle_words=2), tiny_task_sizes
    )
    assert Counter(map(tuple, result.collect())) == brute_force_near_duplicates(
        corpus, 2
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, corpus):
    docs = with_conflicting_columns(make_df(spark, corpus))
    deduplicated_rows = drop_near_duplicates(docs).collect()
    expected = [
        doc_id
        for doc_id, _, _, is_kept in brute_force_near_duplicates(corpus, 5)
        if is_kept
    ]
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(expected)
    assert set(deduplicated_rows) <= set(docs.collect())


def make_candidate_group(spark, pages):
    """Build the member and shingle-set DataFrames for a candidate group with no edges yet."""
    members = [(0, node, node, len(shingles)) for node, shingles in pages.items()]
    sets = [(node, list(shingles), bytes(64)) for node, shingles in pages.items()]
    return (
        make_df(spark, members, "crowd long, node long, clan long, n_shingles long"),
        make_df(spark, sets, "node long, shingles array<long>, marks binary"),
    )


def test_prunes_template_pages_that_cannot_match(spark):
    def make_page(filler_id, filler_size):
        return [*range(80), *range(1000 * filler_id, 1000 * filler_id + filler_size)]

    # Pages 1 and 2 share exactly 80 of 100 shingles; pages 3 and 4 also share their filler.
    pages = {
        1: make_page(1, 10),
        2: make_page(2, 10),
        3: make_page(3, 40),
        4: make_page(3, 41),
    }
    pages |= {n: make_page(n, 11 + n % 30) for n in range(5, 200)}
    remaining = assign_tiles(
        *make_candidate_group(spark, pages), MinHash(), TaskSizes(block_members=10)
    ).collect()
    assert sorted(row.node for row in remaining) == [1, 2, 3, 4]


def make_template_pages(count, vocab_size=50):
    """Return shingle sets for pages made of a 100-word template and 25 filler words.

    The filler vocabulary is small so that shingles are not unique to one page.
    """
    rng = random.Random(15)
    template = random_words(rng, 100)
    fillers = [f"filler{n}" for n in range(vocab_size)]
    pages = (" ".join(template + rng.choices(fillers, k=25)) for _ in range(count))
    return [BIGRAM_MINHASH.shingles(page.encode()).tolist() for page in pages]


def count_candidate_pairs(pages):
    """Return the number of candidate pairs and how many of them need a full set comparison."""
    sets = RankedSets(pa.array(sorted(pages, key=len)), BIGRAM_MINHASH)
    return np.sum(
        [(len(pairs[0]), len(sets.close(*pairs)[0])) for pairs in sets.candidates()], 0
    )


def test_candidate_pairs_grow_roughly_linearly_with_template_pages():
    pages = make_template_pages(8000)
    assert (
        count_candidate_pairs(pages)[0]
        <= 2.5**3 * count_candidate_pairs(pages[:1000])[0]
    )


@pytest.mark.parametrize("vocabulary", [30, 50, 100])
def test_template_pages_yield_few_candidates_and_full_comparisons(vocabulary):
    num_candidates, num_compared = count_candidate_pairs(
        make_template_pages(8000, vocabulary)
    )
    assert num_candidates < 0.1 * math.comb(8000, 2) and num_compared < 80


@given(
    st.integers(0, 999),
    st.integers(3, 400),
    st.integers(1, 24),
    st.sampled_from([0.5, 0.8, 1]),
)
@settings(deadline=None, max_examples=60)
def test_tile_candidates_include_every_similar_pair(
    seed, vocab_size, max_set_size, similarity
):
    rng = random.Random(seed)
    minhash = MinHash(similarity=similarity)

    def random_set(count):
        return set(rng.choices(range(vocab_size), k=count))

    sets = [random_set(rng.randint(1, max_set_size)) for _ in range(200)]
    sets += [
        base - random_set(3) | random_set(rng.randint(1, 3))
        for base in rng.choices(sets, k=150)
    ]
    sets.sort(key=len)
    ranked = RankedSets(pa.array(map(list, sets), pa.list_(pa.int64())), minhash)
    candidates = {
        pair for pairs in ranked.candidates() for pair in zip(*ranked.close(*pairs))
    }
    assert {pair for pair in candidates if ranked.are_similar(*pair)} == {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= similarity
    }


def test_large_candidate_group_is_split_without_losing_edges(spark):
    pages = dict(enumerate(make_template_pages(2400)))
    expected_edges = {(n, -n) for n in range(1, 2400, 100)}
    pages |= {
        copy_id: pages[n][13:] + list(range(13 * n, 13 * n + 12))
        for n, copy_id in expected_edges
    }
    candidate_group = make_candidate_group(spark, pages)
    sizes = TaskSizes(block_members=24)
    num_blocks = len(pages) / sizes.block_members
    assert (
        assign_tiles(*candidate_group, BIGRAM_MINHASH, sizes).count()
        < len(pages) * num_blocks / 3
    )
    edges = link_candidate_groups(*candidate_group, BIGRAM_MINHASH, sizes).collect()
    assert {(max(edge), min(edge)) for edge in edges} == expected_edges


def test_contraction_alone_finds_connected_components(spark):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(20, n) for n in range(21, 30)]
        + [(31, 30)] * 2
    )
    labels = dict(
        find_connected_components(make_df(spark, edges, "a long, b long"), 0).collect()
    )
    components = reference_components(32, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(
        {n for n in labels if labels[n] == labels[node]} == components[node]
        for node in labels
    )


def test_minhash_collisions_match_jaccard_similarity_and_reach_threshold():
    minhash, collisions = MinHash(shingle_words=1), []
    for pair_id in range(2000):
        words = [b"%d-%d" % (pair_id, n) for n in range(50)]
        a, b = (minhash.summary(b" ".join(part))[2] for part in (words[:45], words[5:]))
        collisions.append((a == b).sum())
    assert np.mean(collisions) == pytest.approx(0.8 * 64, abs=0.3)
    assert np.var(collisions) == pytest.approx(0.16 * 64, rel=0.15)
    assert min(collisions) >= minhash.min_collisions


@pytest.mark.parametrize(
    "wrong", [{"shingle_words": 0}, {"similarity": 0}, {"coordinates": 4}]
)
def test_invalid_parameters_are_rejected(wrong):
    with pytest.raises(ValueError):
        MinHash(**wrong)
