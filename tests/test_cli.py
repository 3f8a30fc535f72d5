"""Test that the CLI dispatches to each job with the correct arguments."""

import inspect
import re
import shlex
from pathlib import Path

import pytest

from sightline import cli
from sightline.plans.sql.preprocessing import ATTRACTION_FEATURES
from sightline.streaming.visits import StoredAttractionFeatures
from tests.helpers import assert_same_table, run_sql

README_PATH = Path(__file__).parent.parent / "README.md"
README_COMMANDS = re.findall(
    r"^python -m sightline ([^#\n]+)",
    README_PATH.read_text(encoding="utf-8"),
    re.MULTILINE,
)


@pytest.mark.parametrize(
    "example", README_COMMANDS, ids=lambda example: example.split()[0]
)
def test_readme_commands_match_job_signatures(example):
    options = vars(cli._build_parser().parse_args(shlex.split(example)))
    inspect.signature(options.pop("job")).bind("session", **options)


def test_merge_rerun_skips_processed_years(spark, odd_data, tmp_path):
    for _ in range(2):
        cli.main(["merge", "attractions", odd_data, str(tmp_path)])
    stored = StoredAttractionFeatures(spark, str(tmp_path))
    assert stored.store.batches() == ["2021", "2022", "2024"]
    assert_same_table(stored.read(), run_sql(odd_data, ATTRACTION_FEATURES))


def test_follow_answers_requires_bundle(spark, odd_data, tmp_path):
    with pytest.raises(ValueError, match="bundle"):
        cli.main(["follow", "answers", odd_data, str(tmp_path)])
