from sparkmine.operators import friends as ops
from sparkmine.plans import friends, reference_sql


def _edges(spark, lists):
    rows = [(u, f) for u, fs in lists.items() for f in fs]
    return spark.createDataFrame(rows, "user_id long, friend_id long")


def test_golden_suggestions(spark):
    lists = {1: [2, 3], 2: [1, 3, 4, 10], 3: [1, 2, 4], 4: [2, 3], 6: [7], 7: [6], 10: [2]}
    got = {r["user_id"]: list(r["suggestions"]) for r in ops.recommend_friends(_edges(spark, lists)).collect()}
    assert got == {1: [4, 10], 2: [], 3: [10], 4: [1, 10], 6: [], 7: [], 10: [1, 3, 4]}


def test_limit_and_tie_order(spark):
    star = {0: list(range(1, 13))}
    star.update({i: [0] for i in range(1, 13)})
    got = {r["user_id"]: list(r["suggestions"]) for r in ops.recommend_friends(_edges(spark, star)).collect()}
    assert got[1] == list(range(2, 12))


def test_quarantine_and_cleanup(spark):
    from sparkmine.sources.friends import parse_friend_lists

    # Made-up adjacency rows: spaces, trailing comma, self, repeat, a bad token, null.
    raw = spark.createDataFrame(
        [(1, "2, 3,2,1,"), (2, "1, n/a"), (3, None), (1, "2, 3,2,1,")], "user_id long, friends string"
    )
    parsed = parse_friend_lists(raw)
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [(1, 2), (1, 3)]
    assert [r["user_id"] for r in parsed.quarantine.collect()] == [2]


def test_lines_written(spark, sf0001, scratch_dir):
    from sparkmine.sources.tables import read_table

    recs = friends.run_friend_suggestions(read_table(spark, sf0001, "friend_lists"), scratch_dir)
    lines = spark.read.text(f"{scratch_dir}/suggestions").collect()
    assert len(lines) == recs.count()
    assert all("\t" in r["value"] and not r["value"].endswith(",") for r in lines)
