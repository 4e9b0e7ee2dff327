import random
from collections import Counter
from itertools import combinations, product

import pytest

from signalbox.llm.mixing import (
    Inventory,
    Mix,
    source_mix,
    build_standard_mix,
    assign_weights_round_robin,
)
from signalbox.llm.quotas import STEPS_PER_EPOCH, solve_min_cost_flow, allocate_budget
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, split_words


def test_budget_above_limits_is_redistributed_by_weight():
    limits = {"a": 10, "b": 1000, None: 1000, "unweighted": 1000}

    assert allocate_budget(100, {"a": 3, "b": 1, None: 2}, limits) == {
        "a": 10,
        "b": 30,
        None: 60,
        "unweighted": 0,
    }
    assert allocate_budget(9999, {"a": 1, "b": 1}, limits) == {
        "a": 10,
        "b": 1000,
        None: 0,
        "unweighted": 0,
    }


def test_weights_are_assigned_round_robin_in_code_point_order_with_null_last():
    assert assign_weights_round_robin(["é", None, "a", "Z", ""], (3, 1, 2)) == {
        "": 3,
        "Z": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    subsets = [sources for count in (1, 2, 3) for sources in combinations("abc", count)]
    sizes = {pattern: rng.randint(1, 3) for pattern in rng.sample(subsets, 4)}
    quotas = {source: rng.randint(0, 7) for source in "abc"}

    def compute_objective(usage):
        costs = (
            -(-STEPS_PER_EPOCH * n // sizes[p])
            for p in sizes
            for n in range(1, usage[p] + 1)
        )
        return -sum(usage.values()), sum(costs)

    def is_feasible(usage):
        """Check Hall's condition: no subset of sources must receive more than its total quota."""
        return all(
            sum(n for p, n in usage.items() if {*p} <= {*subset})
            <= sum(map(quotas.get, subset))
            for subset in subsets
        )

    flows = solve_min_cost_flow(sizes, quotas, 2)

    candidates = (
        dict(zip(sizes, usage, strict=True))
        for usage in product(*(range(2 * n + 1) for n in sizes.values()))
    )
    assert compute_objective(sum(map(Counter, flows.values()), Counter())) == min(
        map(compute_objective, filter(is_feasible, candidates))
    )
    assert all(sum(flows[source].values()) <= quotas[source] for source in quotas)
    assert all(source in pattern for source in flows for pattern in flows[source])


def test_overlapping_sources_reach_their_targets_with_even_repetition(spark):
    memberships = [["web"]] * 6 + [
        ["web", "code"],
        ["code", "web", "web"],
        ["books"],
        [],
        None,
    ]
    rows = [(n, f"text {n}", memberships[n % 11], 5 + n % 7) for n in range(4400)]
    docs_df = documents(
        spark, rows, "doc_id long, text string, tags array<string>, tokens int"
    )

    def plan_mix(df, seed):
        inventory = Inventory.take(df, source_col="tags", size_col="tokens", seed=seed)
        return Mix.plan(inventory, {"web": 2, "code": 1, "books": 1}, 32_000, 2)

    mix = plan_mix(docs_df, 1)

    selection = mix.selection().collect()
    tokens_by_source = Counter()
    for row in selection:
        assert set(row.drawn_for) <= set(row.sources) and row.taken == row.size * len(
            row.drawn_for
        )
        assert len(row.drawn_for) in {
            (): [0],
            ("web",): [0, 1],
            ("books",): [2],
        }.get((*row.sources,), [1, 2])
        tokens_by_source.update(row.drawn_for * row.size)
    assert sum(mix.targets.values()) == pytest.approx(32_000)
    assert tokens_by_source == pytest.approx(mix.targets, abs=11)
    sampled_ids = to_multiset(mix.documents().select("doc_id"))
    assert sampled_ids == to_multiset(
        (row.doc_id,) for row in selection for _ in row.drawn_for
    )
    assert sampled_ids == to_multiset(
        plan_mix(docs_df.repartition(5), 1).documents().select("doc_id")
    )
    assert sampled_ids != to_multiset(plan_mix(docs_df, 2).documents().select("doc_id"))


def test_overlapping_sources_share_repetition_limit(spark):
    docs_df = documents(
        spark,
        [(n, "a b", ["x", "y"]) for n in range(50)],
        "doc_id long, text string, source array<string>",
    )

    mix = Mix.plan(Inventory.take(docs_df), {"x": 1, "y": 1}, 300, 2)

    assert mix.targets == {"x": 150, "y": 150}
    assert sum(mix.routed.values()) == 200
    assert (
        Counter(
            source for row in mix.selection().collect() for source in row.drawn_for * 2
        )
        == mix.routed
    )


def test_computes_sizes_and_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (*row, [None, "a", 'q"\\é'][n % 3])
        for n, row in enumerate(make_edge_case_rows())
    ] + [(1, "", "wordless")]
    docs_df = documents(spark, rows, "doc_id long, text string, source string")

    mix = build_standard_mix(docs_df)

    selection = mix.selection().collect()
    assert to_multiset((row.doc_id, row.size) for row in selection) == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(row.taken <= 2 * row.size for row in selection)
    assert set(mix.targets) == {None, "a", 'q"\\é', "wordless"}
    assert set(to_multiset(mix.documents())) <= set(to_multiset(docs_df))


def test_empty_input_returns_empty_mix(spark):
    mix = build_standard_mix(
        documents(spark, [], "doc_id long, text string, source string")
    )

    assert (
        mix.documents().count() == mix.selection().count() == mix.sources().count() == 0
    )


def test_query_totals_are_within_half_a_document_of_each_target(spark, medium_data):
    result_pdf = source_mix(spark, medium_data).toPandas()

    by_source = result_pdf.groupby("source")
    targets = by_source["target"].first()
    assert targets.sum() == pytest.approx(1.5 * result_pdf["size"].sum())
    assert by_source["source_size"].first().equals(by_source["size"].sum())
    assert (
        (by_source["taken"].sum() - targets).abs() <= by_source["size"].max() / 2 + 1
    ).all()
    assert (result_pdf["taken"] <= 2 * result_pdf["size"]).all()
