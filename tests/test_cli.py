"""Tests for the command-line interface."""

import pytest

from starweigh import cli
from starweigh.plans import effects, genres
from starweigh.storage.versions import VersionedFolder
from tests.compare import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_option_types_are_inferred_from_defaults():
    args = cli.build_parser().parse_args(
        ["train-model", "data", "out", "--penalty", "2"]
    )
    assert (args.job, args.output, args.penalty) == (effects.train_model, "out", 2.0)


def test_job_prints_preview_and_saves_full_result(
    spark, awkward_site, tmp_path, capsys
):
    job_args = ["filter-by-genre-pattern", awkward_site, "--pattern", "^Docu"]
    cli.main(["--show", "1", "--save", str(tmp_path), *job_args])
    assert capsys.readouterr().out.count("Docu-Drama") == 1
    saved_df = VersionedFolder(spark, str(tmp_path)).latest().read("result")
    assert_same_rows(
        saved_df, genres.filter_by_genre_pattern(spark, awkward_site, "^Docu")
    )
