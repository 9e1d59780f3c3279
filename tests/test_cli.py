import pytest

from chargehouse.cli import main
from chargehouse.plans import sql


def test_single_dataset_loads_but_build_fails_on_missing_tables(
    spark, tmp_path, capsys
):
    (tmp_path / "postal").mkdir()
    (tmp_path / "postal" / "codes.csv").write_text("postleitzahl;kanton\n8000;ZH")
    lake_dir = str(tmp_path / "lake")
    main(["load", "--landing", str(tmp_path), "--lake", lake_dir, "--only", "postal"])
    assert "codes.csv" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="status_log is missing"):
        main(["build", "--lake", lake_dir, "--warehouse", str(tmp_path / "warehouse")])
