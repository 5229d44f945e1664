"""Tests for the CLI and job discovery."""

import json
import re
from pathlib import Path

import pytest

from marketsift import cli
from tests.support.tables import read_table_rows, write_tables


def test_every_job_is_documented():
    jobs_doc = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(
        cli.find_jobs()
    )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "top_clothing_brands" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "top_clothing_brands",
            "--data",
            awkward_dir,
            "--out",
            str(tmp_path),
            "--format",
            "json",
            "--set",
            "count=2",
        ]
    )
    lines = [
        line
        for part_file in tmp_path.glob("results/top_clothing_brands.json/*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert [json.loads(line)["place"] for line in lines] == [1, 2]
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        cli.main(
            ["run", "top_clothing_brands", "--data", awkward_dir, "--set", "size=2"]
        )


def test_empty_input_fails_without_writing_output(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", sites=[], listing_records=[])
    with pytest.raises(SystemExit, match="no site delivered any record"):
        cli.main(
            [
                "run",
                "consolidate_listings",
                "--data",
                input_dir,
                "--out",
                f"{tmp_path}/out",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_set_option_accepts_json_values(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_products=[{"offer_id": 1, "price_text": "3000", "currency": "CLP"}],
    )
    cli.main(
        [
            "run",
            "normalize_product_offers",
            "--data",
            folder,
            "--out",
            folder,
            "--set",
            'rates={"CLP": 1000}',
        ]
    )
    assert (
        read_table_rows(f"{folder}/results", "normalize_product_offers")[0].price_eur
        == 3
    )
