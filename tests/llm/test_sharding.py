from collections import Counter, defaultdict

from wakeline.llm.sharding import assign_shards, document_shards


def jump(key: int, shards: int) -> int:
    """The published procedure on Python integers."""
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        ahead = int((shard + 1) * (float(1 << 31) / ((key >> 33) + 1)))
    return shard


def test_shards_follow_the_published_procedure(spark):
    keys = [*range(300), -1, -77, 2**63 - 1, -(2**63), 123456789012345678]
    rows = assign_shards(spark.createDataFrame([(k,) for k in keys], "doc_id long"), 24).collect()
    assert {r.doc_id: (r.shard, r.grown_shard) for r in rows} == {k: (jump(k % 2**64, 24), jump(k % 2**64, 25)) for k in keys}


def test_slots_are_gapless_and_growth_only_fills_the_new_shard(spark, medium_dir):
    slots = defaultdict(list)
    for r in document_shards(spark, medium_dir).collect():
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nulls_repeats_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b"), (5, None)], "doc_id long, shard string")
    got = assign_shards(rows, 3).collect()
    assert len(got) == 4 and got[0].__fields__ == ["doc_id", "shard", "slot", "grown_shard"]
    assert Counter(r.shard for r in got if r.doc_id == 5) == {jump(5, 3): 3}
    assert [r.shard for r in got if r.doc_id is None] == [jump(0, 3)]
    assert assign_shards(rows.limit(0), 3).count() == 0
