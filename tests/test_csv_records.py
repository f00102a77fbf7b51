"""CSV records against Python's csv module, for files split at any place."""

from __future__ import annotations

import csv
import io
import random

import pytest

from riskloom.sources.csv_records import read_csv_records


def _written(rows: list[list[str]]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue()


@pytest.fixture
def split_every(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda n: spark.conf.set(key, str(n))
    spark.conf.set(key, before)


@pytest.mark.parametrize("size", [37, 200, 1 << 20])
def test_any_split_gives_the_same_records(spark, tmp_path, split_every, size):
    # Made up: values of quotes, commas, line breaks and backslashes, some of them longer than a split.
    rnd = random.Random(size)
    signs = ["a", "b\\", '"', ",", "\n", "é", " ", "\r\n", '""']
    rows = [[str(i), "".join(rnd.choices(signs, k=rnd.randint(0, 12))), "x"] for i in range(150)]
    rows[40][1] = "long\n" * 40
    rows[41][1] = '"'
    (tmp_path / "t.csv").mkdir()
    header = ["id", "text, with a comma", "last"]
    (tmp_path / "t.csv" / "a.csv").write_text(_written([header, *rows[:100]]), newline="")
    (tmp_path / "t.csv" / "b.csv").write_text(_written([header, *rows[100:]]).rstrip("\n"), newline="")
    split_every(size)
    got = read_csv_records(spark, f"{tmp_path}/t.csv")
    assert got.columns == header
    assert sorted(map(list, got.collect()), key=lambda r: int(r[0])) == rows


def test_uneven_records(spark, tmp_path):
    (tmp_path / "short.csv").write_text('a,b,c\n1,"x\ny"\n\n2,,\r\n3,NA,"q"\n')
    assert sorted(map(tuple, read_csv_records(spark, f"{tmp_path}/short.csv").collect())) == [("1", "x\ny", None), ("2", "", ""), ("3", "NA", "q")]
    (tmp_path / "more.csv").write_text("a,b\n1,2\n3,4,\n")
    with pytest.raises(Exception, match="Expected 2 columns, got 3"):
        read_csv_records(spark, f"{tmp_path}/more.csv").collect()
    (tmp_path / "none.csv").write_text("a,b\n")
    assert read_csv_records(spark, f"{tmp_path}/none.csv").collect() == []
