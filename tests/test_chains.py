import math
import random
from itertools import accumulate

from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from cartomill.operators import chains
from cartomill.operators.chains import order_chains, rank_lists


def test_ranks_and_prefix_sums_for_short_lists_and_rings(table):
    rng, links, expected = random.Random(0), [], []
    node_ids = iter(rng.sample(range(-(2**40), 2**40), 400))
    for length in range(1, 19):
        for is_ring in (False, True):
            nodes = [next(node_ids) for _ in range(length)]
            start = nodes.index(min(nodes)) if is_ring else 0
            nodes = nodes[start:] + nodes[:start]
            weights = rng.choices(range(9), k=length)
            links += zip(
                nodes, [nodes[-1] if is_ring else None, *nodes], weights, strict=False
            )
            for rank, running_min in enumerate(accumulate(nodes, min)):
                prefix_sum = sum(weights[:rank])
                expected.append(
                    (nodes[rank], nodes[0], rank, prefix_sum, is_ring, running_min)
                )
    ranked_df = rank_lists(
        table("node long, before long, weight long", links), ["weight"]
    )
    assert sorted(ranked_df.collect()) == sorted(expected)


def test_long_chain_and_ring_converge_in_logarithmic_rounds(spark, monkeypatch):
    n, rounds, original_jump = 2_000, [], chains._jump
    monkeypatch.setattr(
        chains, "_jump", lambda *args: rounds.append(1) or original_jump(*args)
    )

    # Positions 0 to n - 1 form the chain, the next n the ring. Parts are permuted, some reversed.
    def part_id(pos):
        return (pos * 7919 + 12) % n + n * floor(pos / n)

    def is_reversed(pos):
        return (xxhash64(pos) % 2 != 0) & (part_id(pos) % n != 0)

    def entry_endpoint(pos):
        return 2 * part_id(pos) + is_reversed(pos).cast("long")

    pos = col("id")
    positions_df = spark.range(2 * n)
    next_pos = when(pos == 2 * n - 1, n).otherwise(pos + 1)
    links_df = positions_df.filter(pos != n - 1).select(
        entry_endpoint(pos).bitwiseXOR(1).alias("one_end"),
        entry_endpoint(next_pos).alias("other_end"),
    )
    ring_start = positions_df.filter(part_id(pos) == n).first().id
    rank = when(pos < n, pos).otherwise(pmod(pos - ring_start, lit(n)))
    expected_df = positions_df.select(
        part_id(pos), n * floor(pos / n), is_reversed(pos), rank
    )

    ordered_df = order_chains(positions_df.select(part_id(pos).alias("part")), links_df)
    assert sorted(ordered_df.collect()) == sorted(expected_df.collect())
    assert len(rounds) <= math.ceil(math.log2(n)) + 1
