import pytest

from sparkmine.sources import text


def _write(folder, name, lines):
    path = f"{folder}/{name}"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_labelled_pairs_by_line_number(spark, scratch_dir):
    feats = _write(scratch_dir, "x.txt", [f"{i},{i + 0.5}" for i in range(50)])
    labels = _write(scratch_dir, "y.txt", [str(1 if i % 3 else -1) for i in range(50)])
    rows = text.read_labeled(spark, feats, labels).orderBy("example_id").collect()
    assert [r["example_id"] for r in rows] == list(range(50))
    assert all(r["features"][0] == r["example_id"] for r in rows)
    assert all(r["label"] == (1.0 if r["example_id"] % 3 else -1.0) for r in rows)
    with pytest.raises(ValueError):
        text.read_labeled(spark, feats, _write(scratch_dir, "short.txt", ["1"]))


def test_a_line_with_too_few_fields_is_reported(spark, scratch_dir):
    path = f"{scratch_dir}/lines"
    spark.createDataFrame([("1 2 3",), ("  ",), ("4 5",)], "value string").write.text(path)
    assert sorted(text.read_edges(spark, path).collect()) == [(1, 2), (4, 5)]
    with pytest.raises(Exception, match="expected 3 fields: 4 5"):
        text.read_ratings(spark, path).collect()
