import json

import pytest

from daymark.cli import main
from daymark.sources.predictions import read_predictions
from tests import made_up
from tests.comparison import assert_same_rows


def test_jobs_run_end_to_end_from_shards_to_predictions(spark, tmp_path, capsys):
    def run_job(job, **options):
        main(
            [
                job,
                *(
                    arg
                    for name, value in options.items()
                    for arg in (f"--{name}", str(value))
                ),
            ],
            spark,
        )
        return capsys.readouterr().out

    delivery = made_up.write_delivery(
        tmp_path / "in",
        made_up.delivery(
            made_up.make_impressions(200), made_up.make_unlabelled_impressions(9)
        ),
    )
    (tmp_path / "recipe.json").write_text(
        json.dumps({"name": "calendar", "switches": ["week"]})
    )
    (tmp_path / "boosting.json").write_text(
        json.dumps({"max_leaves": 4, "min_leaf_rows": 10, "max_rounds": 2})
    )
    train_path = tmp_path / "tables/train"
    test_path = tmp_path / "tables/test"
    model_options = {
        "labelled": train_path,
        "recipe": tmp_path / "recipe.json",
        "boosting": tmp_path / "boosting.json",
        "seed": 1,
    }

    assert "is_installed" in run_job(
        "inspect", delivery=delivery, output=tmp_path / "reports"
    )
    assert (
        json.loads(run_job("ingest", delivery=delivery, output=tmp_path / "tables"))[
            "test"
        ]
        == 10
    )
    assert "repeated_id" in run_job("validate", labelled=train_path, test=test_path)
    train_result = json.loads(
        run_job("train", **model_options, test=test_path, output=tmp_path / "trained")
    )
    assert json.loads(run_job("fit", **model_options, output=tmp_path / "scorer"))[
        "valid_loss"
    ] == pytest.approx(train_result["metrics"]["is_installed"]["valid_loss"])
    scores_path = run_job(
        "score", scorer=tmp_path / "scorer", test=test_path, output=tmp_path / "scored"
    ).strip()
    assert_same_rows(
        *(
            read_predictions(spark, path).collect()
            for path in (scores_path, f"{train_result['folder']}/submission")
        )
    )


def test_rejects_unknown_split_mode(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "train",
                "--labelled",
                "a",
                "--test",
                "b",
                "--output",
                "c",
                "--split",
                "random",
            ]
        )
    assert "invalid choice" in capsys.readouterr().err
