"""Loading match results and league tables, on made-up files."""

import datetime as dt

from fennec.plans import matches


def test_results_and_standings(spark, tmp_path):
    folder = tmp_path / "tree" / "landing" / "batch_007" / "matches" / "deep er"
    folder.mkdir(parents=True)
    lines = ["1::30-31::1::North::South::2::1::6/4/2031", "2::30-31::1::East::West::0::0::31/2/2031", "", "broken::line",
             "3::30-31::x::::West::1::99999999999::1/1/2031"]
    (folder / "results.txt").write_bytes("\r\n".join(lines).encode())
    (folder / "_hidden.txt").write_text(lines[0])
    (folder / "other.TXT").write_text(lines[0])
    out = str(tmp_path / "out")
    results = matches.load_match_results(spark, str(tmp_path / "tree"), out)
    rows = results.orderBy("match_id").collect()
    assert [r.match_date for r in rows] == [dt.date(2031, 4, 6), None, dt.date(2031, 1, 1)]
    assert (rows[2].round, rows[2].home, rows[2].away_goals) == (None, None, None)
    assert {r.path for r in rows} == {"landing/batch_007/matches/deep er/results.txt"}
    rejected = spark.read.parquet(out).where("outcome = 'rejected'").select("path", "value").collect()
    assert [r.value for r in rejected] == ["broken::line"]
    table = {r.team: (r.points, r.position) for r in matches.season_standings(results).collect()}
    assert table == {"North": (3, 1), "East": (1, 2), "West": (1, 2), "South": (0, 4)}


def test_no_results_yet(spark, tmp_path):
    (tmp_path / "landing" / "batch_001" / "notes").mkdir(parents=True)
    results = matches.load_match_results(spark, str(tmp_path), str(tmp_path / "out"))
    assert results.count() == 0 and matches.season_standings(results).count() == 0


def test_numbers_with_line_breaks_are_none(spark, tmp_path):
    folder = tmp_path / "landing" / "b" / "matches"
    folder.mkdir(parents=True)
    (folder / "_a=1.txt").write_text("9::s::1::A::B::1::1::1/1/2031\n")
    (folder / "a.txt").write_bytes(b"1::s::1::A::B::2\r::3::1/1/2031\n")
    row = matches.load_match_results(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.match_id, r.home_goals, r.away_goals) for r in row] == [(1, None, 3)]
