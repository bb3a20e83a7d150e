import random

import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.buckets import find_similarity_groups
from daybook.llm.jaccard import choose_bands, drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    documents,
    brute_force_components,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag


def brute_force_jaccard_groups(texts: dict) -> list[tuple]:
    def build_ngrams(words: list[str]) -> set:
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right) if len(left) < 2 * len(right) < 4 * len(left) else 0
        return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    ngram_sets = {
        key: build_ngrams((text or "").lower().split()) for key, text in texts.items()
    }
    return brute_force_components(ngram_sets, is_similar)


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99)]
)
def test_choose_bands_meets_recall_with_max_rows_per_band(threshold, recall):
    bands, rows = choose_bands(threshold, recall, 128)
    assert bands * rows <= 128 and 1 - (1 - threshold**rows) ** bands >= recall
    assert 1 - (1 - threshold ** (rows + 1)) ** (128 // (rows + 1)) < recall


def test_choose_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_bands(0.01, 0.9999, 16)


def test_similar_documents_query_matches_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    assert bag(queries.similar_documents(spark, sample)) == bag(
        brute_force_jaccard_groups(texts)
    )


@pytest.mark.parametrize("block_documents", [7, 1024])
def test_dense_cluster_counts_each_link_once_for_any_block_size(spark, block_documents):
    rng = random.Random(3)
    words = generate_text(120, seed=0).split()

    def make_near_duplicate() -> str:
        edit_positions = rng.sample(range(len(words)), rng.randint(0, 3))
        return " ".join(
            f"x{rng.random()}" if n in edit_positions else w
            for n, w in enumerate(words)
        )

    texts = {key: make_near_duplicate() for key in range(150)} | {
        key: generate_text(40, key) for key in range(150, 170)
    }
    docs = documents(spark, texts.items())
    expected = brute_force_jaccard_groups(texts)
    assert bag(jaccard_join(docs, block_documents=block_documents)) == bag(expected)
    without_counts = jaccard_join(
        docs, block_documents=block_documents, count_links=False
    )
    assert bag(without_counts) == bag((key, *group) for key, _, *group in expected)


def test_grouping_dense_cluster_uses_linear_number_of_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all_except_last(contents, left, right):
        comparison_count.add(len(left) * len(right))
        return np.outer(*(contents.to_numpy()[side] < 999 for side in (left, right)))

    items = spark.range(1000).selectExpr(
        *("id", "id AS content", "id AS fingerprint", "0D AS load"),
        *("array(1L) AS buckets", "array(2L) AS probes"),
    )
    groups = find_similarity_groups(
        items, match_all_except_last, block_items=10, count_links=False
    )
    assert bag(groups, "component_id") == {(0,): 999, (999,): 1}
    assert comparison_count.value < 40 * 1000


def test_grouping_is_transitive_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(60)]
    ids = random.Random(1).sample(range(100), 30)
    # 13 words yield 9 n-grams. Adjacent documents share 8 of 10, a Jaccard similarity of 0.8.
    texts = {key: " ".join(words[start : start + 13]) for start, key in enumerate(ids)}
    actual = jaccard_join(documents(spark, texts.items()))
    assert bag(actual, "n_links", "component_id") == {
        (1, min(ids)): 2,
        (2, min(ids)): 28,
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(150_000, seed=1)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\u2003WORDS "),
    ]
    rows += [
        (7, "two"),
        (8, long_text),
        (8, long_text),
        (9, long_text + " more"),
        (None, long_text),
        (10, "x" * 10**6),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    singletons = [(key, 0, key, True) for key in (1, 2, 3, 4, 7, 10)]
    duplicates = [(5, 1, 5, True), (6, 1, 5, False), (8, 1, 8, True), (9, 1, 8, False)]
    assert bag(jaccard_join(docs)) == bag(singletons + duplicates)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(bag(deduped_df, "doc_id").elements()) == [
        (key,) for key in (1, 2, 3, 4, 5, 7, 8, 10)
    ]
    assert jaccard_join(docs.limit(0)).isEmpty()
