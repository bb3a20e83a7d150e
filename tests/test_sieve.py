import pytest

from daybook.operators import sieve
from daybook.operators.frames import local_frame
from tests.support import bag


@pytest.mark.parametrize("words", [1, 2**18])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    duplicate_keys = [(None,), *[(str(number),) for number in range(100)]]
    unique_keys = [(str(number),) for number in range(100, 500)]
    df = local_frame(spark, duplicate_keys * 2 + unique_keys, "key string")
    candidates, non_candidates = map(
        bag, sieve.split_candidate_duplicate_keys(df, ["key"])
    )
    assert candidates + non_candidates == bag(df) and candidates >= bag(
        duplicate_keys * 2
    )
    assert words == 1 or non_candidates == bag(unique_keys)

    lookup_df = local_frame(spark, duplicate_keys, "key string")
    assert bag(sieve.bloom_semi_join(df, lookup_df, ["key"], nulls_match=True)) == bag(
        duplicate_keys * 2
    )
    assert bag(sieve.bloom_semi_join(df, lookup_df, ["key"])) == bag(
        duplicate_keys[1:] * 2
    )
