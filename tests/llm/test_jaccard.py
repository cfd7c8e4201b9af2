"""Tests for the Jaccard similarity join, candidate pruning and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from laytime.llm import frames, jaccard, jobs, minhash
from laytime.llm.components import roots
from laytime.llm.jaccard import JaccardJoin
from laytime.llm.text import Ragged, mix64
from laytime.sources.tables import create_small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    collect_doc_ids,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records, read_stored_rows


def shingles(text):
    words = tokenize_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else {text}
    )


def find_similar_pairs(rows, threshold=0.8):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows if text is not None}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    pairs = (
        ((a, b), overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return {pair: similarity for pair, similarity in pairs if similarity >= threshold}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_matches_brute_force(result_df, rows):
    pairs = find_similar_pairs(rows)
    components = find_connected_components(dict(rows), pairs)
    expected = {
        doc_id: (root, sum(doc_id in pair for pair in pairs))
        for doc_id, root in components.items()
    }
    assert {
        doc_id: (row["class_id"], row["links"])
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    } == expected


def make_near_duplicate_rows():
    """Return a large cluster straddling the threshold, a long chain, shared passages, duplicates and edge cases."""
    rng = random.Random(0)
    base = generate_text("base", 150)
    long_text = generate_text("long", 40_000)
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(0, 4)), f"e{i}x")
        for i in range(120)
    ]
    texts += [
        " ".join(generate_text("chain", 500).split()[8 * step : 8 * step + 100])
        for step in range(40)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(i, rng.randint(5, 40))}"
        for i in range(60)
    ]
    texts += [generate_text("copy")] * 30 + [
        generate_text("copy").upper(),
        long_text,
        replace_words(long_text, [39_000]),
    ]
    texts += [
        f"{long_text[: len(long_text) // 2]} {generate_text('ending', 20_000)}",
        generate_text("tie", 24),
        generate_text("tie", 29),
    ]
    texts += [None, None, "", "", "?!", "...", "two words", "Two, words.", "words two"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_size", [16, 512])
def test_classes_and_links_match_brute_force(spark, block_size):
    rows = make_near_duplicate_rows()
    assert_matches_brute_force(
        JaccardJoin(block_size=block_size).classes(documents(spark, rows)), rows
    )


def test_pairs_match_brute_force_at_custom_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rows = make_near_duplicate_rows()
    pairs_df, members_df = JaccardJoin(threshold=0.5, block_size=50).pairs(
        documents(spark, rows)
    )
    representatives = {row["representative_id"] for row in records(members_df)}
    expected = find_similar_pairs(
        [row for row in rows if row[0] in representatives], 0.5
    )
    actual = [
        ((row["left_id"], row["right_id"]), row["similarity"])
        for row in records(pairs_df)
    ]
    assert sorted(actual) == sorted(expected.items()) and members_df.count() == len(
        rows
    )


@pytest.fixture
def tile_counts(monkeypatch):
    counts, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda df: counts.append(original_tiles(df).count()) or original_tiles(df),
    )
    return counts


def test_near_duplicate_and_shared_passage_clusters_need_few_tiles(spark, tile_counts):
    rng = random.Random(0)
    base = generate_text("base", 220)
    passage = generate_text("passage", 70)
    texts = [
        replace_words(base, rng.sample(range(220), 2), f"e{i}x") for i in range(3_000)
    ]
    texts += [f"{passage} {generate_text(i, 30)}" for i in range(3_000)]
    texts += [texts[0], replace_words(texts[-1], [99])]
    actual = records(
        JaccardJoin(block_size=32)
        .classes(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
    )
    expected = [(0, 3_000)] * 3_000 + [(doc_id, 0) for doc_id in range(3_000, 5_999)]
    assert [(row["class_id"], row["links"]) for row in actual] == [
        *expected,
        (5_999, 1),
        (0, 3_000),
        (5_999, 1),
    ]
    assert tile_counts[0] < (3_000 / 32) ** 2 / 10


def test_deduplicates_sparse_cluster_through_hub_document(spark, tile_counts):
    rng = random.Random(0)
    base = generate_text("loose", 120)
    rows = make_near_duplicate_rows()
    cluster = [
        replace_words(base, rng.sample(range(120), 2), f"e{i}x") for i in range(3_000)
    ] + [base]
    deduplicated_df = JaccardJoin(block_size=32).keep_one_per_class(
        documents(spark, [*rows, *enumerate(cluster, start=1_000)])
    )
    assert collect_doc_ids(deduplicated_df) == sorted(
        {
            *find_connected_components(dict(rows), find_similar_pairs(rows)).values(),
            1_000,
        }
    )
    assert tile_counts[0] < (3_000 / 32) ** 2 / 10


def test_keeps_one_document_per_class(spark):
    near_duplicate = replace_words(generate_text(1, 200), [7])
    rows = [
        (5, generate_text(1, 200)),
        (5, generate_text(1, 200)),
        (9, near_duplicate),
        (None, near_duplicate),
        (5, generate_text(2)),
        (None, generate_text(3)),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, rows + [(7, None, None, None), (8, None)])
    )
    deduplicated_df = JaccardJoin().keep_one_per_class(corpus_df)
    assert (
        collect_doc_ids(deduplicated_df) == [5, 5, 7, 8, None]
        and deduplicated_df.columns == corpus_df.columns
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert not records(JaccardJoin().classes(documents(spark, [])))


def test_job_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(medium_dir, "documents")
    ]
    assert_matches_brute_force(jobs.near_duplicate_classes(spark, medium_dir), rows)


def test_posterior_crosses_tolerance_at_min_match_counts():
    similarity = (np.arange(200_000) + 0.5) / 200_000
    for step, min_matches in enumerate(minhash.min_match_counts(0.8, 1e-5), 1):
        num_hashes = step * minhash.HASHES_PER_STEP
        densities = [
            similarity**matches * (1 - similarity) ** (num_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        prob_below_min, prob_at_min = (
            density[similarity >= 0.8].sum() / density.sum() for density in densities
        )
        assert prob_below_min < 1e-5 <= prob_at_min


@pytest.mark.parametrize(("shared", "survivors"), [(80, 3_000), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    hashes = mix64(np.arange(3_000 * 100)).reshape(3_000, 100)
    full_sets, subsets = (
        Ragged.of_sizes(hashes[:, :size].ravel(), np.full(3_000, size))
        for size in (100, shared)
    )
    left = minhash.compute_signatures(full_sets)
    right = minhash.compute_signatures(subsets)
    min_matches = minhash.min_match_counts(0.8, 1e-5)
    match_counts = (left == right).sum(axis=1)
    match_prob = shared / 100
    assert match_counts.mean() == pytest.approx(
        minhash.NUM_HASHES * match_prob, rel=0.01
    )
    assert match_counts.var() == pytest.approx(
        minhash.NUM_HASHES * match_prob * (1 - match_prob), rel=0.1
    )
    batches = (slice(start, start + 100) for start in range(0, 3_000, 100))
    num_retained = sum(
        minhash.prune_candidates(
            left[batch], right[batch], np.eye(100, dtype=bool), min_matches
        ).sum()
        for batch in batches
    )
    assert num_retained == survivors


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(1_000, 1_100), 100)
    edges = [
        *zip(path, path[1:]),
        *((2_500, leaf) for leaf in range(2_000, 2_050)),
        (3_000, 3_000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_by_key(
        roots(create_small_table(spark, edges + edges, "a bigint, b bigint")), "node"
    )
    assert {node: row["root"] for node, row in actual.items()} == {
        n: r for n, r in expected.items() if n != r
    }
