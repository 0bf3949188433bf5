"""Loading account exports batch by batch, on made-up files."""

import datetime as dt

from fennec.plans import accounts

HEADER = "number,opened,closed,first,last,city,postcode,phone"


def _write(root, batch, name, lines, ending="\n"):
    folder = root / "landing" / batch / "accounts"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(ending.join(lines).encode())


def test_last_line_of_the_largest_path_counts(spark, tmp_path):
    root = tmp_path / "tree"
    _write(root, "b1", "x.csv", ["", HEADER, "1,2031-01-02,,Ann,Lee,Ulm,0123,5", "", '2,2031-02-30,,"Bo ""B"", jr",,"",1,2', '3,,,a"b,,,,', "4,,,,,,", "x,,,,,,,"], "\r\n")
    _write(root, "b2", "x.csv", ["9,,,,,,,", "1,2031-01-02,2031-05-06,Ann,Old,Ulm,0123,5", "1,2031-01-02,2031-05-06,Ann,New,Ulm,0123,5", "99999999999999999999,,,,,,,"])
    _write(root, "b2", "_y.csv", [HEADER, "7,,,,,,,"])
    _write(root, "b2", "empty.csv", [])
    want = {
        (1, dt.date(2031, 1, 2), dt.date(2031, 5, 6), "Ann", "New", "Ulm", "0123", "5"),
        (2, None, None, 'Bo "B", jr', None, None, "1", "2"),
    }
    for name, batches in {"all": ["*"], "in order": ["b1", "b2"], "backwards": ["b2", "b1", "b1"]}.items():
        out = str(tmp_path / name)
        for batch in batches:
            found = accounts.load_accounts(spark, str(root), out, batch)
        assert {tuple(r) for r in found.collect()} == want
        assert found.count() == 2
        rejected = {(r.path, r.value) for r in accounts.rejected_lines(spark, out).collect()}
        first, second = (f"landing/{b}/accounts/x.csv" for b in ("b1", "b2"))
        assert rejected == {(first, '3,,,a"b,,,,'), (first, "4,,,,,,"), (first, "x,,,,,,,"), (second, "99999999999999999999,,,,,,,")}
