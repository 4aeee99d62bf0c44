"""Records of files without a key, numbered and paired by position."""

import math
import random

import pytest

from lumenstat.operators.numbering import number_rows
from lumenstat.plans.regression import FEATURES, holdout_regression_files_job, holdout_regression_keyless_job, keyless_pairs
from lumenstat.sources.csv_files import read_numbered


def write_files(folder, lines, cuts):
    folder.mkdir()
    edges = [0, *sorted(cuts), len(lines)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        (folder / f"part-{i:03}.csv").write_text("".join(f"{line}\n" for line in lines[a:b]))
    return str(folder)


@pytest.fixture
def small_blocks(spark):
    """Blocks of 400 bytes, so that even small files are read by many tasks."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ["400", "1"]):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, old):
        spark.conf.set(name, value)


def test_pairs_do_not_depend_on_files(spark, tmp_path, small_blocks):
    draw = random.Random(4)
    xs = [["", "NaN", "1e-3", "-2.5", "7"][i % 5] if j == i % 10 else repr(draw.uniform(-9, 9))
          for i in range(500) for j in range(10)]
    features = [",".join(xs[10 * i:10 * i + 10]) for i in range(500)]
    targets = ["" if i % 50 == 49 else str(i) for i in range(500)]              # empty lines are records
    left = write_files(tmp_path / "f", features, [3, 4, 300])
    right = write_files(tmp_path / "t", targets, [0, 120, 121, 122, 499])
    rows = {r.position: r for r in keyless_pairs(spark, left, right).collect()}
    assert sorted(rows) == list(range(500))
    for i, row in rows.items():
        for text, value in zip([*features[i].split(","), targets[i]], row[1:]):
            assert value is None if text == "" else math.isnan(value) if text == "NaN" else value == float(text)


def test_keyed_and_keyless_files_give_the_same_fit(spark, tmp_path):
    draw = random.Random(5)
    rows = [[draw.uniform(0, 1) for _ in FEATURES] for _ in range(60)]
    lines, answers = [",".join(map(repr, r)) for r in rows], [repr(sum(r)) for r in rows]
    keyed = [write_files(tmp_path / n, [f"{i},{x}" for i, x in enumerate(part)], [20]) for n, part in (("kf", lines), ("kt", answers))]
    plain = write_files(tmp_path / "f", lines, [7]), write_files(tmp_path / "t", answers, [30, 40])
    expected, _ = holdout_regression_files_job(spark, *keyed, str(tmp_path / "o1"))
    found, report = holdout_regression_keyless_job(spark, *plain, str(tmp_path / "o2"))
    assert report.first()[:2] == (48, 12)
    assert [(r[0], r[1]) for r in sorted(found.collect())] == [(r[0], r[1]) for r in sorted(expected.collect())]
    assert [r[2] for r in sorted(found.collect())] == pytest.approx([r[2] for r in sorted(expected.collect())], rel=1e-9)


def test_errors_are_clear(spark, tmp_path):
    one = write_files(tmp_path / "f", [",".join("1" * 10)] * 5, [])
    with pytest.raises(ValueError, match="5 records on one side, 4 on the other"):
        keyless_pairs(spark, one, write_files(tmp_path / "t", ["1"] * 4, []))
    with pytest.raises(Exception, match="expected 2 fields"):
        read_numbered(spark, write_files(tmp_path / "w", ["1,2", "1,2,3"], []), ["a", "b"], str(tmp_path / "s1")).count()
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_numbered(spark, write_files(tmp_path / "n", ["1,two"], []), ["a", "b"], str(tmp_path / "s2")).count()


def test_row_numbers_in_groups(spark, tmp_path):
    rows = [("hot" if i % 3 else str(i % 7), (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(6)
    found = number_rows(df, ["v"], str(tmp_path / "r"), ["g"], "total").collect()
    for g in {g for g, _ in rows}:
        own = sorted((r for r in found if r.g == g), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(len(own))) and {r.total for r in own} == {len(own)}
        assert [r.v for r in own] == sorted(v for k, v in rows if k == g)
