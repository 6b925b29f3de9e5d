"""Tests for the physical plans of training and scoring: sorts, shuffles and generated code."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from foreshock.models import load_models
from foreshock.models.saved_models import FrozenModels, ModelStore, encode
from foreshock.sources import feed
from foreshock.sources.tables import SCHEMAS
from tests.inboxes import feed_line


@pytest.fixture(scope="module")
def lines(default_spark):
    rows = [(n, "web", "test", feed_line(n, cpu=n % 9)) for n in range(30)]
    return default_spark.createDataFrame(rows, SCHEMAS["feed_lines"])


@pytest.fixture(scope="module")
def store(lines, tmp_path_factory):
    model_store = ModelStore(lines.sparkSession, str(tmp_path_factory.mktemp("models")))
    model_store.write(load_models.fit(feed.parse_and_materialize(lines, "test")))
    return model_store


def test_training_sorts_examples_once(lines, capsys):
    with patch.object(load_models, "_judge", wraps=load_models._judge) as judge_spy:
        load_models.train(feed.parse_and_materialize(lines, "test"))
    judge_spy.call_args.args[0].explain()
    # The other sort is for the per-context sums.
    assert capsys.readouterr().out.count("Sort [") == 2


def test_scoring_codegen_stays_within_jit_method_size_limit(lines, store, capsys):
    scored_df = FrozenModels(store.read()).score(
        encode(feed.parse_and_materialize(lines, "test"))
    )
    assert len(scored_df.collect()) == 90
    scored_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
