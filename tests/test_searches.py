"""Compare search operators with brute force, using low thresholds to exercise the large-group code paths."""

import random
from collections import defaultdict

import pytest

from tallyline.operators.audit_trail import report_link_gaps
from tallyline.operators.components import connected_components
from tallyline.operators.item_codes import (
    find_candidate_code_pairs,
    mistyped_item_codes,
)
from tallyline.operators.similarity import similar_orders
from tallyline.operators.substitutions import pair_leftover_lines
from tallyline.sources.tables import read_ledger
from tests.support.books import DatasetBuilder, line
from tests.support.compare import (
    to_multiset,
    connect_duckdb,
    query,
    run_named_statement,
)
from tests.support.events import recording


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = [f"n{i}" for i in range(400)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a string, b string")
    for node, label in connected_components(edges_df).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [set(pair), set(star), set(chain)]


def greedy_pairs(data_dir):
    candidates_sql = (
        "SELECT * FROM allowed_leftover_pair ORDER BY gap, ordered_code, billed_code"
    )
    matched_keys, pairs = set(), []
    for pair in query(
        connect_duckdb(data_dir, "allowed_leftover_pair"), candidates_sql
    ):
        pair_keys = {(pair[0], code) for code in pair[1:3]}
        if not pair_keys & matched_keys:
            matched_keys |= pair_keys
            pairs.append(pair)
    return to_multiset(pairs)


def test_variant_lookup_finds_all_mistyped_codes(spark, tmp_path):
    rng = random.Random(4)

    def add_typos(code):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(code) + 1)
            code = (
                code[:pos]
                + rng.choice(["", "a", "7", "-", "é"])
                + code[pos + rng.randrange(2) :]
            )
        return code

    ordered_codes = sorted(
        {"".join(rng.choices("AB7", k=rng.randint(1, 16))) for _ in range(150)}
    )
    billed_codes = {add_typos(code) for code in ordered_codes * 3}
    builder = DatasetBuilder().order(
        "P", *(line(code, 1, "1") for code in ordered_codes)
    )
    data_dir = builder.invoice(
        "I", "P", *(line(code, 1, "1") for code in billed_codes)
    ).save(tmp_path)
    mistyped_df = mistyped_item_codes(read_ledger(spark, data_dir))
    assert to_multiset(mistyped_df) == run_named_statement(
        data_dir, "mistyped_item_codes"
    )


def test_candidate_count_grows_linearly_for_codes_with_common_suffix(spark):
    def count_candidates(num_codes):
        prefixes_df = spark.range(num_codes).selectExpr(
            "'P' AS purchase_order_id", "left(md5(string(id)), 8) AS head"
        )
        ordered_df = prefixes_df.selectExpr(
            "purchase_order_id", "head || '-STANDARD-PACK' AS ordered_code"
        )
        billed_df = prefixes_df.selectExpr(
            "purchase_order_id", "head || 'X-STANDARD-PACK' AS billed_code"
        )
        return find_candidate_code_pairs(billed_df, ordered_df).count()

    assert count_candidates(800) < 4.2 * count_candidates(200) < 30_000


def test_variants_are_generated_only_for_large_orders_and_never_broadcast(
    spark, tmp_path
):
    builder = DatasetBuilder()
    sizes = [300, *[4] * 500]
    for i, size in enumerate(sizes):
        codes = [f"PART-{7919 * item:07d}" for item in range(size)]
        builder.order(f"P{i}", *(line(code, 1, "1") for code in codes))
        builder.invoice(f"I{i}", f"P{i}", *(line(f"{code}X", 1, "1") for code in codes))
    data_dir = builder.save(tmp_path / "data")
    with recording(spark, tmp_path) as metrics:
        actual = to_multiset(mistyped_item_codes(read_ledger(spark, data_dir)))
    assert actual == run_named_statement(
        data_dir, "mistyped_item_codes"
    ) and actual.total() == sum(sizes)
    assert sum(
        metrics.rows_per_task(lambda node: node["nodeName"] == "Generate")
    ) < 2 * (80 * 300 + 4 * 500)

    def has_generate_node(node):
        return node["nodeName"] == "Generate" or any(
            map(has_generate_node, node["children"])
        )

    plan_nodes = [
        event["sparkPlanInfo"] for event in metrics.events if "sparkPlanInfo" in event
    ]
    for node in plan_nodes:
        plan_nodes += node["children"]
        assert not (node["nodeName"] == "BroadcastExchange" and has_generate_node(node))


def test_pair_generation_for_identical_orders_is_distributed_across_tasks(
    spark, tmp_path
):
    builder = DatasetBuilder()
    for i in range(2_000):
        builder.order(f"P{i}", *(line(item, 1, "1") for item in "ABCD"))
    pairs_df = similar_orders(builder.ledger(spark, tmp_path))
    with recording(spark, tmp_path) as metrics:
        assert pairs_df.count() == 2_000 * 1_999 // 2
    assert (
        max(metrics.rows_per_task(lambda node: "Join" in node["nodeName"]))
        < 0.6 * 2_000 * 1_999 // 2
    )


def test_finds_all_similar_orders_across_order_sizes(spark, tmp_path):
    builder, rng = DatasetBuilder(), random.Random(5)
    for group in range(40):
        items = rng.sample(range(90), rng.choice([5, 6, 9, 10, 11, 15, 26, 60]))
        for variant in range(8):
            sampled_items = rng.sample(
                items, len(items) - rng.randint(0, len(items) // 4)
            )
            builder.order(
                f"P{group}-{variant}",
                *(line(f"I{item}", 1, "1") for item in sampled_items),
            )
    data_dir = builder.save(tmp_path)
    assert to_multiset(
        similar_orders(read_ledger(spark, data_dir))
    ) == run_named_statement(data_dir, "similar_orders")


def test_finds_all_report_link_gaps_with_small_buckets(spark, odd_dir):
    gaps_df = report_link_gaps(read_ledger(spark, odd_dir), stretch=3)
    assert to_multiset(gaps_df) == run_named_statement(odd_dir, "report_link_gaps")
