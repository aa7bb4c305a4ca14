"""Tests for running the speed command in subprocesses, using only the configuration set here."""

import os
import subprocess
import sys
from pathlib import Path

from paystrata import cli
from tests.building import publish_messages, make_line, make_message
from tests.comparing import read_text_lines


def speed_layer_args(base_dir):
    return [
        "speed",
        f"{base_dir}/in",
        *[f"{base_dir}/out/task{task}" for task in range(1, 8)],
    ]


def test_new_process_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    spark_conf = {
        "spark.master": "local[2]",
        "spark.ui.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": tmp_path / "shared",
        "spark.paystrata.keepRunning": "false",
        "spark.paystrata.valuesOnly": "true",
    }
    conf_text = "".join(f"{key} {value}\n" for key, value in spark_conf.items())
    (tmp_path / "spark-defaults.conf").write_text(conf_text)
    env_overrides = {
        "SPARK_CONF_DIR": str(tmp_path),
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    command = [sys.executable, "-m", "paystrata", *speed_layer_args(tmp_path)]

    for offset, amount in enumerate(["6000", "7000"]):
        publish_messages(
            tmp_path / "in", [make_message(offset, make_line(importe=amount))]
        )
        subprocess.run(
            command,
            env=os.environ | env_overrides,
            cwd=tmp_path,
            check=True,
            timeout=600,
        )

    assert read_text_lines(tmp_path / "out" / "task1") == ["1", "1"]
    assert read_text_lines(tmp_path / "out" / "task2") == ["6000.0", "7000.0"]


def test_command_fails_fast_without_checkpoint_dir(configure, tmp_path, capsys):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": ""})
    assert cli.main(speed_layer_args(tmp_path)) == 2
    assert "set spark.checkpoint.dir" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
