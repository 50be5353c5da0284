"""CSV files whose columns come in any order."""

import csv
import gzip
import random

import pytest

from facetflow.plans.facts import inferred_csv_totals, load_csv_files
from facetflow.sources.csv import files_by_header, read_csv_by_name
from facetflow.streaming.jobs import csv_folder_stream, run_csv_folder


def test_cells_go_by_header_name(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    for name, text in {"a.csv": "State,Color,Count\nCA,Red,1\n", "b.csv": 'Color,"Extra, one",Count,State\n"Blue, light",x, 2 ,\n', "c.csv": ""}.items():
        (folder / name).write_text(text)
    columns = ["State", "Color", "Count"]
    got = read_csv_by_name(spark, str(folder), columns)
    assert got.columns == columns and {tuple(r) for r in got.collect()} == {("CA", "Red", "1"), (None, "Blue, light", " 2 ")}
    (folder / "d.csv").write_text("State,color,Count\nCA,Red,1\n")
    with pytest.raises(ValueError, match="d.csv lacks the column Color"):
        read_csv_by_name(spark, str(folder), columns)


@pytest.mark.parametrize(
    "cells, count_type, total",
    [
        (["1", "-2147483648", ""], "int", -2147483647.0),
        (["1", "2147483648"], "bigint", 2147483649.0),
        (["1", " 12 "], "double", 13.0),
        (["1e3", "NaN"], "double", 1000.0),
        (["99999999999999999999"], "double", 1e20),
        (["5", "1_000"], "string", 5.0),
        (["5", "  "], "string", 5.0),
        (["5", "1d"], "string", 5.0),
        ([""], "string", None),
    ],
)
def test_count_gets_one_type_from_all_cells(spark, tmp_path, cells, count_type, total):
    (tmp_path / "a.csv").write_text("State,Color,Count\n" + "".join(f"CA,Red,{c}\n" for c in cells))
    row = inferred_csv_totals(spark, str(tmp_path)).first()
    assert (row.state, row.total_records, row.total_count, row.count_type) == ("CA", len(cells), total, count_type)


#: Cells made up for the test that a reader by lines would break.
CELLS = [("A\nB", "Red", "1"), ('say "x"', "a,b", "2"), ("\r\nC\r", "back\\slash\\", "3"), (" CA ", "'", "4"), ('"', '""\n"', "5"), ("", "\n", "x\ny")]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_cells_are_kept_exactly(spark, tmp_path, quoting):
    folder = tmp_path / "in"
    folder.mkdir()
    with open(folder / "a.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=quoting, lineterminator="\n").writerows([("State", "Color", "Count"), *CELLS])
    want = {(state or None, color, int(count)) for state, color, count in CELLS[:-1]}
    loaded = load_csv_files(spark, str(folder), str(tmp_path / "facts"), str(tmp_path / "rejects"))
    assert {tuple(r) for r in loaded.collect()} == want
    assert [r.count_raw for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == ["x\ny"]
    streamed = run_csv_folder(spark, csv_folder_stream(spark, str(folder)), str(tmp_path / "s"), str(tmp_path / "r"), str(tmp_path / "c"))
    assert {(r.state or None, r.color, r["count"]) for r in streamed.collect()} == want


def test_headers_are_found_without_reading_the_files(spark, tmp_path):
    """A file that can't be read further than its start still shows its header."""
    whole = gzip.compress(b"State,Count\n" + random.Random(1).randbytes(1 << 20))
    (tmp_path / "a b.csv.gz").write_bytes(whole[: len(whole) // 2])
    (tmp_path / "c.csv").write_text("State,Color,Count\r\nCA,Red,1\r\n")
    (tmp_path / "empty.csv").write_text("")
    found = files_by_header(spark, str(tmp_path))
    assert {header: [file.rsplit("/", 1)[1] for file in files] for header, files in found.items()} == {"State,Count": ["a b.csv.gz"], "State,Color,Count": ["c.csv"]}


def test_files_with_carriage_returns(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'State,Color,Count\r\n"A\nB",Red,1\r\n')
    assert [tuple(r) for r in read_csv_by_name(spark, str(tmp_path), ["Count", "State"]).collect()] == [("1", "A\nB")]
