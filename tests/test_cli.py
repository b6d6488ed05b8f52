"""CLI tests that run every batch job on text files. All input lines are synthetic."""

from __future__ import annotations

import json

import pytest

from tallframe import cli
from tests.support import assert_rows_equal, make_dataframe, write_table

LABELLED_LINES = [f"{n % 2},{n % 2} {1 - n % 2}" for n in range(20)]
LIBSVM_LINES = [f"{n % 2} {n % 2 + 1}:1" for n in range(20)]
VECTOR_LINES = [f"{n % 2}\t{n % 2 * 3}" for n in range(20)]

# Command -> (input lines, extra options, expected summary, expected reports).
MODEL_JOBS = {
    "linear-regression": (
        LABELLED_LINES,
        "--step-size 2",
        {"rmse": 0},
        ["predictions"],
    ),
    "isotonic-regression": (
        [f"{-(n % 2)},{n % 2}" for n in range(20)],
        "--no-increasing",
        {"mse": 0},
        ["boundaries", "predictions"],
    ),
    "logistic-regression": (
        LIBSVM_LINES,
        "--steps 5",
        {"micro_precision": 1},
        ["predictions"],
    ),
    "linear-svm": (
        LIBSVM_LINES,
        "--steps 5 --training-share 0.5",
        {"accuracy": 1},
        ["predictions"],
    ),
    "multinomial-regression": (
        LABELLED_LINES,
        "--width 2 --solver newton",
        {"accuracy": 1},
        ["predictions"],
    ),
    "sparse-multinomial": (
        LIBSVM_LINES,
        "--iterations 4",
        {"micro_precision": 1},
        ["predictions"],
    ),
    "naive-bayes": (
        LABELLED_LINES,
        "--smoothing 0.5",
        {"accuracy": 1},
        ["predictions"],
    ),
    "decision-tree": (
        LIBSVM_LINES,
        "--categorical 0:2",
        {"test_error": 0},
        ["predictions", "rules.txt"],
    ),
    "kmeans": (
        VECTOR_LINES,
        "--clusters 2",
        {"total_cost": 0, "total_points": 20},
        ["centres"],
    ),
    "factorization": (
        [
            f"{user},{item},{1 + 4 * ((user + item) % 2)}"
            for user in range(4)
            for item in range(4)
        ],
        "--iterations 3 --penalty 1e-7",
        {"mse": 0},
        ["predictions"],
    ),
}
# Command -> (unlabelled line, scoring options, output column, expected value).
SCORING_CASES = {
    "linear-regression": ("1 0", "", "prediction", 1),
    "isotonic-regression": ("0.5", "", "prediction", -0.5),
    "logistic-regression": ("2:1", "", "prediction", 1),
    "linear-svm": ("2:1 7:3", "", "prediction", 1),
    "multinomial-regression": ("1 0", "", "prediction", 1),
    "sparse-multinomial": ("2:1", "--layout libsvm", "prediction", 1),
    "naive-bayes": ("1 0", "", "prediction", 1),
    "decision-tree": ("2:1", "", "prediction", 1),
    "kmeans": ("1\t2", "", "cluster_id", 1),
    "factorization": ("0,1", "", "prediction", 5),
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on a header plus lines and returns the output directory."""

    def run_command(command: str, lines: list[str], options: str = ""):
        (tmp_path / "input.txt").write_text("\n".join(["header", *lines]))
        path_args = f"--input {tmp_path}/input.txt --output {tmp_path}/output"
        cli.main(f"{command} {path_args} {options}".split())
        return tmp_path / "output"

    return run_command


def read_summary(output_dir):
    return json.loads((output_dir / "summary.json").read_text())


def read_report_lines(report_dir) -> set[str]:
    return {
        line
        for part in report_dir.glob("part-*")
        for line in part.read_text().splitlines()
    }


@pytest.mark.parametrize("command", MODEL_JOBS)
def test_jobs_write_quarantine_reports_and_model(spark, tmp_path, run, command):
    lines, options, expected_summary, expected_reports = MODEL_JOBS[command]
    output_dir = run(command, lines, f"--model {tmp_path}/model {options}")
    assert read_summary(output_dir) == pytest.approx(expected_summary, abs=1e-6)
    assert all((output_dir / report).exists() for report in expected_reports)
    assert (tmp_path / "model" / "model.json").exists()
    quarantine_df = spark.read.parquet(f"{output_dir}/lines/status=malformed")
    assert_rows_equal(
        quarantine_df.select("file_name", "line_id", "line"),
        [("input.txt", 1, "header")],
    )

    line, options, column, expected = SCORING_CASES[command]
    (tmp_path / "new.txt").write_text(f"header\n{line}\n{lines[0]}")
    path_args = f"--input {tmp_path}/new.txt --output {tmp_path}/scores --model {tmp_path}/model"
    cli.main(f"score {path_args} {options}".split())
    scores_df = spark.read.parquet(f"{tmp_path}/scores/predictions").select(
        "line_id", column
    )
    actual = dict(scores_df.collect())
    assert actual.keys() == {2, 3} and actual[2] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("command", ["linear-svm", "kmeans"])
def test_command_fails_without_valid_lines(tmp_path, run, command):
    with pytest.raises(SystemExit, match="no line is usable"):
        run(command, [], f"--model {tmp_path}/model")
    assert not (tmp_path / "model").exists()


def test_diverged_fit_fails_without_saving_model(tmp_path, run):
    with pytest.raises(SystemExit, match="overflowed"):
        run(
            "linear-regression",
            [f"{n},{300 + n} 290" for n in range(9)],
            f"--model {tmp_path}/m",
        )
    assert not (tmp_path / "m").exists()


def test_wide_input_fails_fast_unless_correlations_are_disabled(tmp_path, run):
    lines = ["\t".join(str(row * column) for column in range(5000)) for row in (1, 3)]
    with pytest.raises(ValueError, match="4096"):
        run("column-statistics", lines)
    assert not (tmp_path / "output").exists()
    stats = read_report_lines(
        run("column-statistics", lines, "--no-correlations") / "statistics"
    )
    assert len(stats) == 1 + 6 * 5000 and "mean\t4999\t4999\t9998.0" in stats


def test_load_reports_inferred_width(run):
    output_dir = run("load", ["1\t2", "3\t4", "5"], "--layout dense")
    report = json.loads((output_dir / "_inferred.json").read_text())
    assert (report["width"], report["lines_set_aside"]) == (2, 2)


def test_job_fails_fast_when_model_directory_is_in_use(tmp_path, run):
    with pytest.raises(FileExistsError, match="already in use"):
        run("naive-bayes", LABELLED_LINES, f"--model {tmp_path}")
    assert not (tmp_path / "output").exists()


def test_topics_reports_terms_and_mixtures(run):
    output_dir = run(
        "topics", ["9 0 1", "0 0 0", "0 9 1"], "--topics 2 --iterations 2 --top-terms 1"
    )
    assert read_summary(output_dir) == {"vocabulary_size": 3, "topics": 2}
    assert len(read_report_lines(output_dir / "top_terms")) == 1 + 2
    id_pairs = {
        tuple(line.split("\t")[:2])
        for line in read_report_lines(output_dir / "mixtures")
    }
    assert id_pairs == {("line_id", "doc_index"), ("2", "0"), ("4", "2")}


def test_itemsets_are_written_as_bracketed_lines(run):
    output_dir = run("itemsets", ["b a", "a b c", "a"], "--min-support 0.5")
    assert read_report_lines(output_dir / "itemsets") == {
        "[a], 3",
        "[b], 2",
        "[a,b], 2",
    }
    assert read_summary(output_dir) == {"frequent_itemsets": 3}


def test_show_option_prints_column_statistics(run, capsys):
    output_dir = run("column-statistics", VECTOR_LINES, "--show 50")
    assert "max\t1\t1\t3.0" in read_report_lines(output_dir / "statistics")
    assert "spearman" in capsys.readouterr().out


def test_load_accepts_delimiter_and_width(spark, run):
    output_dir = run("load", ["1;2", "3"], "--layout dense --delimiter ; --width 2")
    assert [
        row.features for row in spark.read.parquet(f"{output_dir}/status=ok").collect()
    ] == [[1, 2]]


def test_row_matrix_quarantines_rows_and_writes_left_vectors(spark, tmp_path):
    rows = enumerate([[3.0, 0.0], [0.0, 2.0], [1.0], None])
    make_dataframe(spark, rows, "row_id long, features array<double>").write.parquet(
        f"{tmp_path}/rows"
    )
    cli.main(
        f"row-matrix --input {tmp_path}/rows --output {tmp_path}/out --width 2".split()
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2
    assert len(read_report_lines(tmp_path / "out" / "left_vectors")) == 1 + 4
    assert len(read_report_lines(tmp_path / "out" / "estimated_cosines")) == 1 + 1


def test_help_describes_options_and_lists_queries(capsys):
    for command, expected in (
        ("linear-svm", "L2 penalty"),
        ("query", "order_type_itemsets"),
    ):
        with pytest.raises(SystemExit):
            cli.main([command, "--help"])
        assert expected in capsys.readouterr().out


def test_named_query_writes_parquet(spark, tmp_path):
    write_table(spark, tmp_path, "part", [(1, "X", 9)])
    cli.main(
        f"query --name expand_ranges --data-dir {tmp_path} --output {tmp_path}/out".split()
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
