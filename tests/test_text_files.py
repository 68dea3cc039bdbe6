"""Text readers on files with known content."""

from __future__ import annotations

from pathlib import Path

from quarry.sources import text_files


def lines_of(spark, folder, text):
    path = Path(folder) / "part.txt"
    path.write_bytes(text.encode())
    return text_files.read_lines(spark, str(path))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_lines_of_a_file_and_a_folder(spark, scratch_dir):
    one = lines_of(spark, scratch_dir, " a\t\n\nb\r\nc\rÄ")
    expected = [(" a\t",), ("",), ("b",), ("c",), ("Ä",)]
    assert rows(one) == expected
    (Path(scratch_dir) / "more.txt").write_text("b\n")
    assert sorted(rows(text_files.read_lines(spark, scratch_dir))) == sorted([*expected, ("b",)])


def test_adjacency(spark, scratch_dir):
    text = "1 2 2\t1\n  -7  \n \t\n3 4x\n9223372036854775807 0\n9223372036854775808\n1 2 2 1\n"
    good, bad = text_files.parse_adjacency(lines_of(spark, scratch_dir, text))
    assert rows(good) == [(1, [2, 2, 1]), (-7, []), (9223372036854775807, [0]), (1, [2, 2, 1])]
    assert rows(bad) == [("3 4x",), ("9223372036854775808",)]


def test_named_vectors(spark, scratch_dir):
    text = '"Ford, T",1\n"Ka" ,1.5,-2e3,.5\nx,1,,2\ny,NaN\nz,1e999\nw,1d\nonly\n'
    good, bad = text_files.parse_named_vectors(lines_of(spark, scratch_dir, text))
    assert rows(good) == [('"Ka" ', [1.5, -2000.0, 0.5]), ("only", [])]
    assert rows(bad) == [('"Ford, T",1',), ("x,1,,2",), ("y,NaN",), ("z,1e999",), ("w,1d",)]


def test_labeled_points(spark, scratch_dir):
    lines = lines_of(spark, scratch_dir, "1,2,0\n1,x,1\n3,4,\n")
    good, bad = text_files.parse_labeled_points(lines)
    assert rows(good) == [([1.0, 2.0], 0.0)] and rows(bad) == [("1,x,1",), ("3,4,",)]
    good, bad = text_files.parse_labeled_points(lines, labeled=False)
    assert rows(good) == [([1.0, 2.0], None), ([3.0, 4.0], None)] and rows(bad) == [("1,x,1",)]
