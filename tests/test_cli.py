import os

import pytest

from dimforge.__main__ import main, parser
from dimforge.conf import new_scratch_dir


def test_parser_rejects_unknown_job():
    with pytest.raises(SystemExit):
        parser().parse_args(["run", "no_such_job", "/src", "--out", "/x"])


def test_run_load_list_and_drop(spark, data_dir, capsys):
    src = os.path.join(data_dir, "sf0.001")
    work = new_scratch_dir(spark, "test-cli")
    assert main(["run", "dim_film", src, "--out", f"{work}/dim_film"], spark) == 0
    assert spark.read.parquet(f"{work}/dim_film").count() > 0
    ns = "test_cli_" + os.path.basename(work).replace("-", "_")[-8:]
    main(["load", src, "--namespace", ns, "--location", f"{work}/wh"], spark)
    out = capsys.readouterr().out
    assert "factRental" in out and "written=True" in out
    main(["list-schemas"], spark)
    assert ns in capsys.readouterr().out.split()
    assert main(["drop-schema", ns], spark) == 0
    with pytest.raises(ValueError):
        main(["drop-schema", "public"], spark)
