"""Storage-tree reports on a small listing built here."""

from lexigraph.operators import storage

SCHEMA = (
    "path string, is_dir boolean, length bigint, replication int, block_size bigint, modified_at timestamp, "
    "owner string, blocks array<struct<offset: bigint, length: bigint, hosts: array<string>>>"
)


def status(spark):
    """A storage listing made up for the test: paths, owners and hosts are invented."""
    from datetime import datetime

    t = datetime(2026, 1, 5)
    rows = [
        ("/data/ev", True, 0, None, None, t, "etl", None),
        ("/data/ev/dt=1/part-00001.gz", False, 300, 3, 128, t, "etl", [(128, 172, ["h2", "h2", "h3"]), (0, 128, ["h1", "h2", None, ""])]),
        ("/data/ev/dt=1/_SUCCESS", False, 0, 3, 128, t, None, []),
        ("/data/ev/_temporary/a/part-0", False, 10, 3, 128, None, None, [(0, 10, ["h1"])]),
        ("/data/ev/dt=1/.part.crc", False, 8, 3, 128, t, None, [(0, 8, ["h1"])]),
        ("/data/logs/x.txt", False, 50, None, 128, None, None, [(0, 50, None)]),
        ("/home/u/notes.txt", False, 5, 1, 128, t, "u", [(0, 5, ["h3"])]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_inventory_leaves_out_markers_hidden_and_empty(spark):
    got = {r.path: (r.name, r.length) for r in storage.file_inventory(status(spark)).collect()}
    assert got == {
        "/data/ev/dt=1/part-00001.gz": ("part-00001.gz", 300),
        "/data/logs/x.txt": ("x.txt", 50),
        "/home/u/notes.txt": ("notes.txt", 5),
    }


def test_block_listing(spark):
    got = {r.path: (r.block_count, r.block_hosts) for r in storage.file_block_listing(status(spark)).collect()}
    # Blocks in offset order; a null host name is skipped, an empty one kept.
    assert got["/data/ev/dt=1/part-00001.gz"] == (2, ["h1-h2-", "h2-h2-h3"])
    assert got["/data/ev/dt=1/_SUCCESS"] == (0, [])
    assert got["/data/logs/x.txt"] == (1, [""])


def test_host_load_counts_distinct_hosts_per_block(spark):
    got = {r.host: (r.replicas, r.bytes, r.files) for r in storage.host_block_load(status(spark)).collect()}
    assert got == {"h1": (3, 146, 3), "h2": (2, 300, 1), "h3": (2, 177, 2)}


def test_under_replicated(spark):
    got = sorted((r.path, r.offset, r.hosts) for r in storage.under_replicated_blocks(status(spark)).collect())
    assert got == [
        ("/data/ev/_temporary/a/part-0", 0, 1),
        ("/data/ev/dt=1/.part.crc", 0, 1),
        ("/data/ev/dt=1/part-00001.gz", 0, 2),
        ("/data/ev/dt=1/part-00001.gz", 128, 2),
    ]


def test_dataset_summary(spark):
    got = {r.dataset: (r.files, r.bytes) for r in storage.dataset_storage_summary(status(spark)).collect()}
    assert got == {"ev": (1, 300), "logs": (1, 50)}
