from tabfit.sources import files


def test_empty_files_are_found_without_their_owners_and_rights(spark, tmp_path, monkeypatch):
    """``listFiles`` looks up owner and rights of every file, which takes a process each on a mounted folder."""
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "empty.csv").touch()
    (tmp_path / "a" / "full.csv").write_text("x")
    fs, root = files._qualified(spark, str(tmp_path))

    class Listing:
        listStatus = staticmethod(fs.listStatus)

    monkeypatch.setattr(files, "_qualified", lambda *_: (Listing, root))
    assert [r.path.rsplit("/", 3)[1:] for r in files.empty_files(spark, str(tmp_path)).collect()] == [["a", "b", "empty.csv"]]
