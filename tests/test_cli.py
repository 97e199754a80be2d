"""End-to-end CLI tests, from landed documents to marts, on the smallest dataset."""

import os
import shutil
from pathlib import Path

import pytest

from spokeline.cli import main
from spokeline.plans import territory
from spokeline.sources.stored import read_table
from tests.support import (
    at,
)


@pytest.fixture
def data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def copy_to_landing(data_dir, landing_dir, *tables):
    for table in tables:
        (landing_dir / table).mkdir()
        shutil.copyfile(
            f"{data_dir}/{table}.parquet", landing_dir / table / "first.parquet"
        )


def test_territory_job_classifies_every_cell(spark, data, warehouse):
    assert main(["territory", data, warehouse.root, "--clipped"]) == 0
    total_cells_df = (
        warehouse.table(territory.TYPE_PROFILES).read().groupBy().sum("cells")
    )
    assert total_cells_df.first()[0] == read_table(spark, data, "grid_cells").count()


def test_queries_can_be_listed_and_saved(spark, data, tmp_path, capsys):
    main(["list"])
    assert "network_changes" in capsys.readouterr().out
    main(["query", "network_changes", data, "--output", str(tmp_path / "changes")])
    assert "docks_total" in spark.read.parquet(str(tmp_path / "changes")).columns
