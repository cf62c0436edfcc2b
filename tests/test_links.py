"""Tests for the link graph algorithms against pure Python reference results."""

import random

import pyarrow as pa
import pytest

from reelrank.operators import components
from reelrank.operators.components import connected_components
from reelrank.operators.links import link_authority
from tests.building import make_dataframe, video
from tests.comparing import to_dict_by_key


def name(index):
    return f"v{index:010d}"


def test_link_authority_matches_reference_pagerank(spark):
    rng = random.Random(1)
    links = {node: {node + 1} for node in range(30)}
    links |= {
        node: set(rng.sample(range(25, 60), rng.randrange(4))) - {node}
        for node in range(30, 60)
    }
    texts = {
        src: " ".join(f"watch?v={name(dst)}" for dst in [*targets, *targets, src, 999])
        for src, targets in links.items()
    }

    authority = dict.fromkeys(links, 1.0)
    for _ in range(20):
        dangling_share = sum(
            authority[node] for node in links if not links[node]
        ) / len(links)
        contributions = {
            node: sum(
                authority[src] / len(targets)
                for src, targets in links.items()
                if node in targets
            )
            for node in links
        }
        authority = {
            node: 0.15 + 0.85 * (contributions[node] + dangling_share) for node in links
        }

    result = link_authority(
        make_dataframe(
            spark, [video(name(node), video_text=text) for node, text in texts.items()]
        )
    )
    assert to_dict_by_key(result, "video_id", "authority") == pytest.approx(
        {name(node): score for node, score in authority.items()}, 1e-10
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, edges_per_task):
    nodes = random.Random(2).sample([name(i) for i in range(700)], 700) + [
        "",
        "a\x00b",
        "a\x00c",
        "😀",
    ]
    chain = nodes[:400]
    star = nodes[400:600]
    pair_nodes = nodes[600:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, star[0]) for leaf in star[1:]),
        *pairs,
    ]
    edges += [(right, left) for left, right in pairs]

    edge_table = pa.table(list(zip(*edges, strict=True)), names=["source", "target"])
    roots = connected_components(spark.createDataFrame(edge_table), edges_per_task)
    nodes_by_root = {}
    for node, root in to_dict_by_key(roots, "node", "root").items():
        nodes_by_root.setdefault(root, set()).add(node)
    assert set(map(frozenset, nodes_by_root.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )


def test_hub_edges_are_split_across_tasks(spark, monkeypatch):
    link_to_roots = components.link_to_roots

    def link_with_edge_limit(edges: pa.Table) -> pa.Table:
        if edges.num_rows > 8_000:
            raise MemoryError(f"{edges.num_rows} edges in one task")
        return link_to_roots(edges)

    monkeypatch.setattr(components, "link_to_roots", link_with_edge_limit)
    roots = connected_components(
        spark.range(40_000).selectExpr("id", "-1L AS hub"), edges_per_task=4_000
    )
    assert [size for _, size in roots.groupBy("root").count().collect()] == [40_001]
