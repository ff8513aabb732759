from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest

from cartomill.llm import tallies
from cartomill.llm.near_duplicates import SHARD_BYTES
from cartomill.session import ship_package

BUCKETS_OF_100_TB = 10**14 // SHARD_BYTES


@pytest.mark.parametrize(
    ("n_buckets", "fan_out"),
    [(11, tallies.FAN_OUT), (11, 2), (BUCKETS_OF_100_TB, tallies.FAN_OUT)],
)
def test_feature_counts_match_reference_with_and_without_relays(
    spark, n_buckets, fan_out
):
    ship_package(spark)
    rng = np.random.default_rng(0)
    features = rng.integers(-(2**63), 2**63, 500)
    rows = [(i % 13, int(rng.choice(features)), i - 300) for i in range(600)]
    rows += [(shard, 7, shard) for shard in range(13)] + [(13, 8, 0)]
    doc_ids_by_feature = defaultdict(list)
    for _, feature, doc_id in rows:
        doc_ids_by_feature[feature].append(doc_id)

    def extract_occurrences(shard):
        return shard["feature"].to_numpy().view(np.uint64), shard["holder"].to_numpy()

    shards = spark.createDataFrame(rows, "shard long, feature long, holder long")
    shared_counts = tallies.count_shared_features(
        shards, extract_occurrences, n_buckets, fan_out
    ).toArrow()
    for shard, feature, _ in rows:
        feature_counts = tallies.FeatureCounts(
            shared_counts.filter(pc.field("shard") == shard), n_buckets
        )
        (count,), (min_doc_id,) = feature_counts.look_up(
            np.array([feature]).view(np.uint64)
        )
        assert count == len(doc_ids_by_feature[feature])
        assert count == 1 or min_doc_id == min(doc_ids_by_feature[feature])


def bytes_per_entry(keys, span):
    """Estimate packed bytes per entry, given about 100 bytes of fixed overhead per Spark row."""
    ones = np.ones(len(keys), np.int32)
    packed = tallies._pack_counts(0, keys, ones, ones, span)
    return (packed.nbytes + 100 * packed.num_rows) / len(keys)


def test_row_packing_stays_efficient_at_100_tb_scale():
    hashes = np.random.default_rng(1).integers(0, 2**64, 400_000, np.uint64)
    baseline_bytes = bytes_per_entry(
        tallies._keys(hashes, 120), tallies.relay_span(120)
    )
    span = tallies.relay_span(BUCKETS_OF_100_TB)
    relay_bytes = bytes_per_entry(tallies._keys(hashes, BUCKETS_OF_100_TB), span)
    bucket_bytes = bytes_per_entry(tallies._keys(hashes, span), 1)
    assert max(relay_bytes, bucket_bytes) < 1.6 * baseline_bytes
