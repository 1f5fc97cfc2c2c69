"""Tests for the partition-local nearest-neighbour search, using synthetic points."""

import numpy as np
import pyarrow as pa

from millage.operators.nearest_in_slice import make_local_search


def test_local_search_does_not_buffer_all_partition_results():
    num_sites, k = 40_000, 21
    site_ids = np.tile(np.arange(num_sites), 2)
    zeros = np.zeros(2 * num_sites)
    is_site = np.arange(2 * num_sites) < num_sites
    points = pa.table(
        {
            "site": site_ids,
            "is_site": is_site,
            "x": 8.0 * site_ids,
            "y": zeros,
            "z": zeros,
            "curve": site_ids,
        }
    )

    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    probe_count = 0
    for batch in make_local_search(k, [], 500)(iter(points.to_batches(10_000))):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        probes = batch.filter(~batch["is_site"].to_numpy(zero_copy_only=False))
        probe_count += len(probes)
        for probe in probes.take([0, len(probes) - 1]).to_pylist():
            candidate_sites = range(
                max(0, probe["site"] - k), min(num_sites, probe["site"] + k)
            )
            expected = sorted(
                (8 * abs(site - probe["site"]), site) for site in candidate_sites
            )[:k]
            assert [tuple(entry.values()) for entry in probe["nearest"]] == expected
    assert probe_count == num_sites
    assert peak_bytes < 3 * points.nbytes
