import random

import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.arrays import RaggedArray, lengths_to_offsets
from daybook.llm.search import BlockIndex, quantize_vectors, top_k
from daybook.operators.frames import local_frame
from daybook.sql_checks import load_statement
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, bag

VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def make_sparse_vectors(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    term_lists = [rng.sample(range(12), rng.randint(0, 5)) for _ in range(count)]
    return [
        (97 * n, terms, [rng.randint(-2, 2) for _ in terms])
        for n, terms in enumerate(term_lists)
    ]


def brute_force_top_k(documents, query, k: int) -> list[tuple]:
    query_id, *vector = query
    query_weights = dict(zip(*vector))
    scores = [
        (
            -sum(
                query_weights.get(term, 0) * weight
                for term, weight in zip(terms, weights)
            ),
            doc_id,
        )
        for doc_id, terms, weights in documents
        if doc_id != query_id
    ]
    return [
        (query_id, rank, doc_id, -neg_score)
        for rank, (neg_score, doc_id) in enumerate(sorted(scores)[:k], 1)
    ]


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample),
        sample,
        load_statement("nearest_vectors"),
    )


@pytest.mark.parametrize(("block_size", "shard_postings"), [(1, 10_000), (7, 40)])
def test_handles_signed_weights_and_ties_across_block_and_shard_sizes(
    spark, block_size, shard_postings
):
    rows = make_sparse_vectors(150, seed=1)
    input_dfs = (local_frame(spark, data, VECTOR_SCHEMA) for data in (rows, rows[::5]))
    result = top_k(
        *input_dfs,
        4,
        exclude_own=True,
        block_size=block_size,
        shard_postings=shard_postings,
    )
    assert bag(result) == bag(
        hit for row in rows[::5] for hit in brute_force_top_k(rows, row, 4)
    )


def test_prunes_blocks_with_upper_bound_below_kth_score():
    ids = np.arange(4000)
    terms = RaggedArray(ids // 40, lengths_to_offsets(np.ones(len(ids), int)))
    index = BlockIndex(ids, terms, 1 + ids % 40, block_size=8)
    top_ids, scores, blocks_scored = index.search(
        np.array([7, 50]), np.array([3, 1]), k=3
    )
    assert (top_ids.tolist(), scores.tolist()) == ([319, 318, 317], [120, 117, 114])
    assert (blocks_scored, index.blocks) == (1, 500)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0, 9.0]),
        (2, []),
        (3, [3e38, 0.0]),
    ]
    rows += [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
    ]
    rows += [(None, [1.0, 1.0]), (8, [-3e38])]
    df = with_conflicting_columns(
        local_frame(spark, rows, "vec_id bigint, embedding array<float>")
    )
    vectors = with_conflicting_columns(quantize_vectors(df, "vec_id", "embedding", 256))
    assert bag(top_k(vectors, vectors.filter("id = 0"), 9, exclude_own=True)) == bag(
        [
            (0, 1, 3, 2**63 - 1),
            (0, 2, 1, 128 * 256 - 256),
            (0, 3, 2, 0),
            (0, 4, 8, -(2**63)),
        ]
    )
    assert top_k(vectors, vectors.limit(0), 1).isEmpty()
    assert top_k(vectors.limit(0), vectors, 1).isEmpty()
