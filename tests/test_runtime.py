import os
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer

from tillroll import cli
from tillroll.ml.persist import load_model, load_table, save_version
from tillroll.session import fresh_dir, shared_root, work_dir
from tillroll.sources.versions import new_version, newest_version


def test_outputs_live_under_the_shared_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    path = fresh_dir(spark, "x")
    assert path.startswith(work_dir(spark)) and work_dir(spark).startswith(root)
    assert fresh_dir(spark, "x") != path


def test_versions_replace_each_other_and_keep_foreign_files(spark):
    df = spark.createDataFrame([("a",), ("b",)], "c string")
    model = Pipeline(stages=[StringIndexer(inputCol="c", outputCol="i")]).fit(df)
    folder = os.path.join(tempfile.mkdtemp(), "model")
    assert newest_version(spark, folder) is None
    os.makedirs(folder)
    open(os.path.join(folder, "keep.txt"), "w").write("not ours")
    first = save_version(spark, folder, model=model, rows=df)
    second = save_version(spark, folder, model=model, rows=df.limit(1))
    assert (first.number, second.number) == (1, 2) and newest_version(spark, folder) == second
    assert load_model(spark, second, cached=False).transform(df).count() == 2
    assert load_table(spark, second, "rows").count() == 1 and load_table(spark, first, "rows").count() == 2
    df.write.parquet(f"{new_version(folder, 3).path}/rows")  # never completed
    assert newest_version(spark, folder) == second
    assert newest_version(spark, folder, below=2) == first
    assert os.path.exists(os.path.join(folder, "keep.txt"))


def test_cli_runs_a_job(spark, sf0001, capsys):
    assert "daily_sales" in cli.jobs() and len(cli.jobs()) == 65
    out = os.path.join(tempfile.mkdtemp(), "daily")
    cli.main(["daily_sales", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    ranged = os.path.join(tempfile.mkdtemp(), "ranged")
    cli.main(["daily_sales_in_range", sf0001, "--set", "start=2024-03-01", "--set", "end=2024-03-31", "--out", ranged])
    days = [r.Date for r in spark.read.parquet(ranged).collect()]
    assert days and all(d.year == 2024 and d.month == 3 for d in days)
    cli.main(["list"])
    assert "recommend_all_customers" in capsys.readouterr().out


def test_package_stands_alone():
    import shutil
    import subprocess
    import sys

    import tillroll

    alone = tempfile.mkdtemp(prefix="alone-")
    shutil.copytree(os.path.dirname(tillroll.__file__), os.path.join(alone, "tillroll"))
    code = (
        "import importlib, pkgutil, tillroll\n"
        "for m in pkgutil.walk_packages(tillroll.__path__, 'tillroll.'):\n"
        "    if m.name != 'tillroll.__main__':\n"
        "        importlib.import_module(m.name)\n"
        "print('ok')\n"
    )
    out = subprocess.run([sys.executable, "-c", code], cwd=alone, capture_output=True, text=True, timeout=300,
                         env={**os.environ, "PYTHONPATH": alone})
    assert out.returncode == 0 and out.stdout.strip() == "ok", out.stderr
