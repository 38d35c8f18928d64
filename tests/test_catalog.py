import os

from skein.__main__ import main


def test_command_line_runs_a_query(spark, small, scratch, capsys):
    main(["list"])
    assert "consumer_lag" in capsys.readouterr().out.split()
    out = os.path.join(scratch, "lag")
    main(["run", "consumer_lag", small, out])
    assert spark.read.parquet(out).count() > 0
