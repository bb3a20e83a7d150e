from collections import Counter, defaultdict

import pytest

from daybook.llm import queries
from daybook.llm.mixing import Curriculum, mix_sources, plan_mix
from daybook.operators.frames import local_frame
from daybook.sql_checks import load_statement
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_matches_sql, bag, get_executed_plan


def make_curriculum(spark, schedules: dict, **settings) -> Curriculum:
    schedules_df = local_frame(
        spark, schedules.items(), "source string, weights array<double>"
    )
    return Curriculum(schedules_df, **settings)


def make_corpus(spark, counts: dict, text: str = "two words"):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, text, "en", source) for doc_id, source in enumerate(sources)]
    )


def test_source_mix_meets_targets_with_whole_documents(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    sizes_df = mix_df.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes_df, sample, load_statement("document_sizes"))
    sources = defaultdict(list)
    for row in mix_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sources[row.source, row.source_size, row.target].append(row)
    assert sum(key[2] for key in sources) == pytest.approx(
        1.5 * sum(key[1] for key in sources)
    )
    for (_, size, target), rows in sources.items():
        assert target <= 2 * size
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_shortfall_from_capped_sources_is_redistributed_by_weight(spark):
    """A 300-word budget is split 3:1:2:3; source A, then c, is capped at twice its size."""
    docs = make_corpus(spark, {"c": 20, None: 45, "A": 5, "b": 30})
    plan = plan_mix(docs, queries.standard_curriculum(docs))
    targets = dict(plan.select("source", "target").distinct().collect())
    assert targets == pytest.approx({"A": 20, "b": 50, "c": 80, None: 150})


def test_each_training_phase_follows_weight_schedules(spark):
    docs = make_corpus(spark, {"early": 1000, "late": 1000, "pause": 1000})
    schedules = {"early": [2.0, 0.0], "late": [0.0, 2.0], "pause": [3.0, 0.0, 0.0, 3.0]}
    mixed_df = mix_sources(
        docs, make_curriculum(spark, schedules, share=1.8, max_epochs=2)
    )
    rows = mixed_df.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    phase_counts = Counter((row.source, int(row.position * 3)) for row in rows)
    assert [phase_counts["early", n] for n in range(3)] == [1000, 600, 200]
    assert [phase_counts["late", n] for n in range(3)] == [200, 600, 1000]
    assert [phase_counts["pause", n] for n in range(3)] == [900, 0, 900]

    early_ids = [row.doc_id for row in rows if row.source == "early"]
    assert sorted(early_ids[:1000]) == list(range(1000)) != early_ids[:1000]
    plan = get_executed_plan(mixed_df)
    assert "rangepartitioning" in plan and "Python" not in plan


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"a": 200, "b": 50})
    plans = [
        plan_mix(
            df,
            make_curriculum(spark, {"a": [1.0], "b": [1.0, 3.0]}, share=0.5, seed=seed),
        )
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    ]
    baseline, repartitioned, reseeded = (sorted(plan.collect()) for plan in plans)
    assert baseline == repartitioned != reseeded


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \t", "en", "a"),
        (3, "x\u00a0y\x0bz", "en", "a"),
    ]
    rows += [rows[-1], (None, "lost", "en", "a"), (4, "w " * 500_000, "en", None)]
    rows += [
        (5, "", "en", "empty"),
        (6, "word", "en", "unplanned"),
        (7, "word", "en", "unwanted"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    schedules = {
        "a": [1.0],
        None: [1.0],
        "empty": [1.0],
        "unwanted": [-1.0, None],
        "absent": [9.0],
    }
    curriculum = make_curriculum(spark, schedules, share=5, max_epochs=2)
    assert bag(plan_mix(docs, curriculum), "doc_id", "size", "taken") == bag(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 4),
            (4, 500_000, 1_000_000),
            (5, 0, 0),
            (6, 1, 0),
            (7, 1, 0),
        ]
    )
    mixed_df = mix_sources(docs, curriculum, position=None)
    assert mixed_df.columns == docs.columns
    assert bag(mixed_df, "doc_id", "position") == {(3, "extra"): 2, (4, "extra"): 2}
    assert mix_sources(docs.limit(0), curriculum).isEmpty()
