"""Readers for lines, whole files, globs, directories, trees and CSV."""

from __future__ import annotations

import os
import uuid

import pytest

from fennec.plans import files
from fennec.sources.readers import read_csv, read_delimited, read_lines


@pytest.fixture(scope="module")
def root(scratch):
    base = os.path.join(scratch, f"tree-{uuid.uuid4().hex}")
    # Made-up landing files: CRLF, missing final break, empty, markers,
    # hidden and temporary names, other extensions and nested folders.
    content = {
        "landing/b0/matches/r1.txt": "a::1\r\nb::2\r\n",
        "landing/b0/matches/r2.txt": "c::3\n\nd::4",
        "landing/b0/matches/empty.txt": "",
        "landing/b0/matches/R3.TXT": "upper\n",
        "landing/b0/matches/r4.txt.bak": "bak\n",
        "landing/b0/matches/_SUCCESS": "",
        "landing/b0/matches/.tmp_1.txt": "tmp\n",
        "landing/b0/matches/deep/r5.txt": "deep\n",
        "landing/b0/matches/_a=1.txt": "hidden\n",
        "landing/b0/matches/_a=1.csv": "hidden,1\n",
        "landing/b0/exports/_a=1.txt": "hidden",
        "landing/b0/exports/d0/_a=1.txt": "hidden",
        "landing/b0/matches/m.csv": "2024,Ab,Cd,1,0\n\n2024,Éf,Gh,2,2,late\n",
        "landing/b0/exports/e1.txt": "1;a;;2\n",
        "landing/b0/exports/d0/e2.txt": "3;b;",
        "landing/b0/exports/d0/d1/e3.txt": "x",
        "landing/b0/exports/empty": "",
        "landing/b0/notes/n.md": "note\n",
        "landing/b1/notes/n2.txt": "note2",
    }
    for rel, text in content.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return base


def values(df):
    return sorted(r[0] for r in df.collect())


def test_lines_of_one_file(spark, root):
    assert values(files.read_text_file(spark, f"{root}/landing/b0/matches/r1.txt")) == ["a::1", "b::2"]
    assert values(read_lines(spark, f"{root}/landing/b0/matches/r2.txt")) == ["", "c::3", "d::4"]


def test_list_keeps_duplicates_and_declares_the_column(spark, root):
    p = f"{root}/landing/b0/matches/r1.txt"
    df = files.read_text_files(spark, [p, p])
    assert df.columns == ["contenido"] and len(values(df)) == 4


def test_glob_skips_other_names_and_depths(spark, root):
    assert values(files.read_match_text_files(spark, root)) == ["", "a::1", "b::2", "c::3", "d::4"]


def test_directory_reads_every_visible_file_one_level(spark, root):
    got = values(files.read_directory(spark, f"{root}/landing/b0/matches"))
    assert "upper" in got and "bak" in got and "tmp" not in got and "deep" not in got
    assert "2024,Ab,Cd,1,0" in got


def test_several_directories(spark, root):
    assert values(files.read_notes_and_exports(spark, root)) == ["1;a;;2", "note", "note2"]


def test_whole_files_one_level_and_recursive(spark, root):
    assert values(files.read_exports_one_level(spark, root)) == ["", "1;a;;2\n", "3;b;"]
    assert values(files.read_exports_recursive(spark, root)) == ["", "1;a;;2\n", "3;b;", "x"]


def test_split_keeps_empty_tokens(spark, root):
    rows = {(r.path, r.pos): r.token for r in files.split_export_content(spark, root).collect()}
    assert rows[("landing/b0/exports/e1.txt", 2)] == "" and rows[("landing/b0/exports/e1.txt", 3)] == "2\n"
    assert rows[("landing/b0/exports/d0/e2.txt", 2)] == ""
    assert rows[("landing/b0/exports/empty", 0)] == ""
    assert len(rows) == 4 + 3 + 1 + 1


def test_header_less_csv_by_position(spark, root):
    rows = sorted(tuple(r) for r in files.read_match_csv(spark, root).collect())
    assert rows == [("2024", "Ab", "Cd", "1", "0", None), ("2024", "Éf", "Gh", "2", "2", "late")]


def test_missing_glob_gives_empty_table(spark, root):
    assert read_lines(spark, f"{root}/nothing/*.txt").count() == 0


def test_regex_delimited_and_csv_readers(spark, root, scratch):
    path = os.path.join(scratch, f"d-{uuid.uuid4().hex}.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("k;v\n1 , a;;b\n2;c , d;\n")
    df = read_delimited(spark, path, r"[ \t]*[,;][ \t]*", ["k", "x", "y", "z"], header_pattern="^k;v$")
    assert sorted(tuple(r) for r in df.collect()) == [("1", "a", None, "b"), ("2", "c", "d", None)]
    csv = os.path.join(scratch, f"c-{uuid.uuid4().hex}.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        fh.write('a,b\n"x, ""y""", z \n,\n')
    got = sorted((tuple(r) for r in read_csv(spark, csv).collect()), key=str)
    assert got == sorted([('x, "y"', " z "), (None, None)], key=str)


def test_files_named_like_partitions_stay_hidden(spark, root):
    everywhere = [files.read_directory(spark, f"{root}/landing/b0/matches"), files.read_match_csv(spark, root),
                  files.read_exports_one_level(spark, root), files.read_exports_recursive(spark, root),
                  read_csv(spark, f"{root}/landing/b0/matches", header=False)]
    assert all("hidden" not in str(df.collect()) for df in everywhere)


def test_whole_files_come_with_their_plain_paths(spark, tmp_path):
    folder = tmp_path / "landing" / "b 1" / "exports" / "ü +%41"
    folder.mkdir(parents=True)
    (folder / "a;b.txt").write_text("x;y")
    (folder / "none.txt").write_text("")
    rows = {tuple(r) for r in files.split_export_content(spark, str(tmp_path)).collect()}
    inside = "landing/b 1/exports/ü +%41"
    assert rows == {(f"{inside}/a;b.txt", 0, "x"), (f"{inside}/a;b.txt", 1, "y"), (f"{inside}/none.txt", 0, "")}


def test_empty_csv_fields_are_null(spark, tmp_path):
    folder = tmp_path / "landing" / "b" / "matches"
    folder.mkdir(parents=True)
    (folder / "m.csv").write_text("1,, ,x\n")
    assert [tuple(r) for r in files.read_match_csv(spark, str(tmp_path)).collect()] == [("1", None, " ", "x", None, None)]
