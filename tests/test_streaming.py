"""Streams: late batches, repeated deliveries and restarts give the batch result."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from baize import queries as q
from baize.plans import changelog
from baize.streaming.changes import ChangeApplier, change_stream, run_change_stream
from baize.streaming.ingest import ingest_to_completion
from tests.helpers import rows_of


def _chunks(path: str, column: str, parts: int, repeat_first: bool = False) -> list[pa.Table]:
    """The rows of ``path`` in ``column`` order, cut into ``parts`` pieces."""
    table = pq.read_table(path).sort_by(column)
    n = table.num_rows
    out = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if repeat_first and i == parts - 1:
            chunk = pa.concat_tables([chunk, table.slice(0, 5)])
        out.append(chunk)
    return out


def test_stream_ingest_equals_batch_and_survives_restart(spark, data_dir, scratch):
    src = f"{scratch}/in"
    import os

    os.makedirs(src)
    table = pq.read_table(f"{data_dir}/odd/flat_extract.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/a.parquet")
    ingest_to_completion(spark, src, f"{scratch}/out", f"{scratch}/ckpt", files_per_trigger=1)
    pq.write_table(table.slice(half), f"{src}/b.parquet")
    staging, quarantine = ingest_to_completion(spark, src, f"{scratch}/out", f"{scratch}/ckpt", files_per_trigger=1)
    batch = q.staging_of(spark, f"{data_dir}/odd")
    assert rows_of(staging) == rows_of(batch)
    assert staging.count() + quarantine.count() == table.num_rows


def test_change_stream_with_late_batches_equals_batch_apply(spark, data_dir, scratch):
    import os

    root = f"{data_dir}/odd"
    src = f"{scratch}/log"
    os.makedirs(src)
    # Time-ordered pieces delivered out of order: later batches arrive before earlier ones.
    pieces = _chunks(f"{root}/oltp_changes.parquet", "batch_time", 4, repeat_first=True)
    chunks = [pieces[2], pieces[0], pieces[3], pieces[1]]
    oltp = q.operational_of(spark, root)
    applier = ChangeApplier(spark, oltp, f"{scratch}/state")
    # The first run sees two files and stops; the restart with the same checkpoint sees the rest,
    # including a repeated delivery of the earliest changes.
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, f"{src}/part-{i:03d}.parquet")
    stream = change_stream(spark, src, files_per_trigger=1)
    run_change_stream(spark, stream, applier, f"{scratch}/ckpt").awaitTermination()
    for i, chunk in enumerate(chunks[2:], 2):
        pq.write_table(chunk, f"{src}/part-{i:03d}.parquet")
    stream = change_stream(spark, src, files_per_trigger=1)
    run_change_stream(spark, stream, applier, f"{scratch}/ckpt").awaitTermination()
    final = applier.tables()
    want = changelog.apply_all(oltp, q.changes_of(spark, root))
    for name in want:
        assert rows_of(final[name]) == rows_of(want[name]), name
    assert applier.log().select("change_id").distinct().count() == applier.log().count()
    assert applier.store.current()["meta"]["stream_batch"] >= 3


def test_warehouse_follows_the_stream(spark, data_dir, scratch):
    import os

    from baize.plans import jobs
    from baize.streaming.warehouse import follow_changes
    from tests import brute_force as bf

    root = f"{data_dir}/sf0.001"
    src = f"{scratch}/log"
    os.makedirs(src)
    chunks = _chunks(f"{root}/oltp_changes.parquet", "batch_time", 3)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{src}/part-{i:03d}.parquet")
    query, follower = follow_changes(
        spark, q.operational_of(spark, root), change_stream(spark, src, files_per_trigger=1),
        f"{scratch}/out", f"{scratch}/ckpt",
    )
    query.awaitTermination()
    # The model: after each file, the state is the start plus every change received so far.
    start = bf.read_state(root)
    wh, hw = bf.full_load(start)
    received = []
    for chunk in chunks:
        received += chunk.to_pylist()
        state, _ = bf.apply_log(start, received)
        nxt, next_hw = bf.sync(wh, hw, state)
        if not bf.blocked(wh, nxt):
            wh, hw = nxt, next_hw
    tables, high_water = jobs.read_warehouse(spark, f"{scratch}/out/warehouse")
    for t, rows in wh.items():
        assert tables[t].count() == len(rows), t
    assert {k: v for k, v in high_water.items()} == hw
    assert len(follower.reports) == len(chunks)


def test_streams_read_tables_kept_as_folders(spark, data_dir, scratch):
    import os

    root = f"{scratch}/tables"
    os.makedirs(root)
    for name in os.listdir(f"{data_dir}/odd"):
        if name.startswith(("flat_", "oltp_")):
            table = pq.read_table(f"{data_dir}/odd/{name}")
            os.makedirs(f"{root}/{name}")
            half = table.num_rows // 2
            pq.write_table(table.slice(0, half), f"{root}/{name}/part-0.parquet")
            pq.write_table(table.slice(half), f"{root}/{name}/part-1.parquet")
    for folder in (root, f"{data_dir}/odd"):
        assert rows_of(q.stream_ingest_extract(spark, folder)) == rows_of(q.staging_of(spark, f"{data_dir}/odd"))
        assert rows_of(q.stream_change_log(spark, folder)) == rows_of(q.apply_change_log(spark, f"{data_dir}/odd"))
    report = {r.table_name: r.row_count for r in q.stream_sync_warehouse(spark, root).collect()}
    assert report == {r.table_name: r.row_count for r in q.stream_sync_warehouse(spark, f"{data_dir}/odd").collect()}
