"""Paths taken only by large or skewed inputs, forced on small data."""

import duckdb

from sparkmine.operators import density as dens
from sparkmine.operators.pairs import co_member_pairs
from sparkmine.runtime import StepStore
from sparkmine.streaming import jobs


def test_hot_groups_are_split_without_changing_pairs(spark):
    rows = [(1, m) for m in range(40)] + [(2, m) for m in range(3)] + [(3, 7)]
    df = spark.createDataFrame(rows, "g long, m long")
    split = co_member_pairs(df, "g", "m", chunk=4).select("g", "x", "y")
    plain = co_member_pairs(df, "g", "m", chunk=1000).select("g", "x", "y")
    got = sorted(tuple(r) for r in split.collect())
    want = sorted(tuple(r) for r in plain.collect())
    assert got == want
    assert len(got) == 40 * 39 + 3 * 2


def test_peeling_without_broadcast_matches(spark, scratch_dir, monkeypatch):
    edges = [(a, b) for a in range(6) for b in range(a + 1, 6)] + [(6, 7), (7, 8), (0, 9), (9, 9)]
    df = spark.createDataFrame(edges, "lo long, hi long")
    runs, removed = dens.peel(df, [0.1], StepStore(spark, f"{scratch_dir}/a"))
    want = sorted(r["id"] for r in dens.densest_set(removed, 0, runs[0]).collect())
    monkeypatch.setattr(dens, "BROADCAST_MAX_ROWS", -1)
    runs2, removed2 = dens.peel(df, [0.1], StepStore(spark, f"{scratch_dir}/b"))
    got = sorted(r["id"] for r in dens.densest_set(removed2, 0, runs2[0]).collect())
    assert got == want == list(range(6))
    assert runs[0].trace == runs2[0].trace


def test_stream_restart_counts_new_files_once(spark, sf0001, scratch_dir):
    import os

    from sparkmine.plans import reference_sql
    from tests.conftest import assert_frames_match, duck_query

    # Split the basket table into two files that arrive one after the other.
    src = f"{scratch_dir}/tables"
    os.makedirs(src)
    con = duckdb.connect()
    base = f"{sf0001}/baskets.parquet"
    con.execute(f"COPY (SELECT * FROM '{base}' WHERE basket_id % 2 = 0) TO '{src}/baskets.parquet' (FORMAT parquet)")
    out = f"{scratch_dir}/out"
    first = jobs.streaming_item_counts(spark, src, out).toPandas()
    con.execute(f"COPY (SELECT * FROM '{base}' WHERE basket_id % 2 = 1) TO '{src}/baskets-0002.parquet' (FORMAT parquet)")
    merged = jobs.streaming_item_counts(spark, src, out).toPandas()
    assert merged["baskets"].sum() > first["baskets"].sum()
    want = duck_query(sf0001, reference_sql("streaming_item_counts"))
    merged["first_placed_at"] = merged["first_placed_at"].astype("datetime64[us]")
    want["first_placed_at"] = want["first_placed_at"].dt.tz_localize(None).astype("datetime64[us]")
    assert_frames_match(merged, want, ["item"])
    # Running again with nothing new changes nothing.
    again = jobs.streaming_item_counts(spark, src, out).toPandas()
    again["first_placed_at"] = again["first_placed_at"].astype("datetime64[us]")
    assert_frames_match(again, merged, ["item"])
