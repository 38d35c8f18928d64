"""Laws of the new logs and of the groups' new starts."""

import os
from collections import defaultdict

import pytest

from skein.plans.migration import migrate
from skein.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_new_logs_keep_records_order_and_positions(spark, request, scratch, folder):
    root, target = request.getfixturevalue(folder), os.path.join(scratch, "new")
    records, commits = read_table(spark, root, "topic_records"), read_table(spark, root, "offset_commits")
    migrate(records, commits, target)
    old = {(r.topic, r.partition, r.offset): r for r in records.collect()}
    moved = {(r.topic, r.partition, r.offset): (r.new_partition, r.new_offset)
             for r in spark.read.parquet(f"{target}/positions").collect()}
    assert moved.keys() == old.keys()
    logs, keys = defaultdict(list), defaultdict(set)
    for (topic, partition, offset), (new, at) in moved.items():
        logs[topic, new].append((at, partition, offset))
        if old[topic, partition, offset].key is not None:
            keys[topic, bytes(old[topic, partition, offset].key)].add(new)
    assert all(len(places) == 1 for places in keys.values())
    assert {new for _, new in logs} == {0, 1, 2, 3}
    for log in logs.values():
        log.sort()
        assert [at for at, _, _ in log] == list(range(len(log)))
        last = {}
        for _, partition, offset in log:
            assert last.get(partition, -1) < offset
            last[partition] = offset
    new = {(r.topic, r.partition, r.offset): r for r in spark.read.schema(records.schema).parquet(f"{target}/records").collect()}
    assert len(new) == len(old)
    for (topic, partition, offset), (to, at) in moved.items():
        a, b = old[topic, partition, offset], new[topic, to, at]
        assert (a.key, a.value, a.timestamp, a.headers) == (b.key, b.value, b.timestamp, b.headers)
    done = defaultdict(int)
    for r in commits.collect():
        done[r.group_id, r.topic, r.partition] = max(done[r.group_id, r.topic, r.partition], r.until_offset)
    starts = {(r.group_id, r.topic, r.new_partition): r.start_offset for r in spark.read.parquet(f"{target}/starts").collect()}
    groups = {(group, topic) for group, topic, _ in list(done)}
    assert starts.keys() == {(g, t, n) for g, t in groups for n in range(4)}
    for (group, topic, to), start in starts.items():
        unread = [at for at, partition, offset in logs[topic, to] if offset >= done.get((group, topic, partition), 0)]
        assert start == min(unread, default=len(logs[topic, to]))
