import inspect

from edgewise.cli import build_parser, main
from edgewise.jobs.catalog import all_jobs
from tests.helpers import read_edge_pairs, rows


def test_help_lists_every_job_with_description():
    help_text = " ".join(build_parser(all_jobs()).format_help().split())
    for name, job in all_jobs().items():
        assert f"{name} {inspect.getdoc(job).split()[0]}" in help_text


def test_passes_options_to_job_and_saves_result(spark, odd_dir, tmp_path):
    main(
        [
            "sample_edges",
            odd_dir,
            "--p",
            "1",
            "--seed",
            "3",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == sorted(
        read_edge_pairs(odd_dir)
    )


def test_prints_result_without_save_option(spark, odd_dir, capsys):
    main(["graph_summary", odd_dir])
    assert "reciprocal_pairs" in capsys.readouterr().out
