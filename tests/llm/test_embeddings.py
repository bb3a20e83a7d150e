import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.embeddings import hadamard, near_duplicate_vectors
from daybook.operators.frames import local_frame
from tests.llm.corpus import (
    brute_force_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_cosine_groups(rows) -> list[tuple]:
    normalized = {
        key: (label, np.divide(vec, np.linalg.norm(vec))) for key, vec, label in rows
    }
    return brute_force_components(
        normalized, lambda a, b: a[0] == b[0] and a[1] @ b[1] >= 0.98
    )


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]]) / 2**0.5
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert hadamard(columns) == pytest.approx(matrix @ columns)


def test_duplicate_vectors_query_matches_brute_force(spark, sample):
    rows = [tuple(row.values()) for row in read_table_rows(sample, "embeddings")]
    assert bag(queries.duplicate_vectors(spark, sample)) == bag(
        brute_force_cosine_groups(rows)
    )


@pytest.mark.parametrize("dimensions", [24, 200])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions):
    rng, rows = np.random.default_rng(1), []
    for pair in range(3000):
        basis, _ = np.linalg.qr(rng.normal(size=(dimensions, 2)))
        cosine = 0.98 + (1e-9 if pair < 2500 else -1e-9)
        neighbor = 7 * basis @ [cosine, (1 - cosine**2) ** 0.5]
        rows += [
            (2 * pair, basis[:, 0].tolist(), 0),
            (2 * pair + 1, neighbor.tolist(), 0),
        ]
    matched_df = near_duplicate_vectors(
        local_frame(spark, rows, EMBEDDING_SCHEMA)
    ).filter("n_links > 0")
    matched_ids = [row.vec_id for row in matched_df.collect()]
    assert len(matched_ids) >= 0.999 * 5000 and max(matched_ids) < 5000


def test_dense_cluster_counts_each_link_once_within_label(spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=64)
    rows = [
        (n, (centroid + rng.normal(0, 0.135, 64)).tolist(), n % 2) for n in range(160)
    ]
    rows += [(1000 + n, *rows[n % 3][1:]) for n in range(20)]
    df = local_frame(spark, rows, EMBEDDING_SCHEMA)
    actual = near_duplicate_vectors(df, within="label", block_vectors=9)
    assert bag(actual) == bag(brute_force_cosine_groups(rows))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(key, vector, 0) for key, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    singletons = [(key, 0, key, True) for key, *_ in rows]
    rows += [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)]
    rows += [(31, [1e300, 2e300], 0), (32, [1e-300, 2e-300], 0)]
    df = with_conflicting_columns(local_frame(spark, rows, EMBEDDING_SCHEMA))
    duplicates = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    assert bag(near_duplicate_vectors(df, within="label")) == bag(
        singletons + duplicates
    )
    assert near_duplicate_vectors(df.limit(0)).isEmpty()
