"""Tests for loss and accuracy metrics, using worked examples."""

import math
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from pixloom.operators import metrics
from pixloom.plans import metrics as queries
from pixloom.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def outputs(spark):
    samples = [(0, 0, 0, [2.0, 0.0]), (0, 1, 1, [1.0, 0.0]), (1, 2, 0, [0.0, 0.0])]
    return spark.createDataFrame(
        [(1, 0, "valid", *sample, None) for sample in samples * 2],
        SCHEMAS["batch_outputs"],
    )


def test_argmax_breaks_ties_by_lowest_index(spark):
    cases = [
        ([1.0, 3.0, 3.0], 1),
        ([-0.0, 0.0], 0),
        ([math.inf, math.nan, math.nan], 1),
        ([-math.inf], 0),
    ]
    cases += [(None, None), ([], None), ([1.0, None], None)]
    scored_df = metrics.score_logits(
        spark.createDataFrame(cases, "logits ARRAY<FLOAT>, label INT")
    )
    assert [row.prediction for row in scored_df.collect()] == [
        expected for _, expected in cases
    ]


def test_loss_is_numerically_stable_and_shift_invariant(spark):
    cases = [
        ([2.0, 0.0], 0),
        ([5002.0, 5000.0], 0),
        ([-9000.0, 9000.0], 0),
        ([-9000.0, 9000.0], 1),
    ]
    scored_df = metrics.score_logits(
        spark.createDataFrame(cases, "logits ARRAY<FLOAT>, label INT")
    )
    assert [row.loss for row in scored_df.collect()] == pytest.approx(
        [0.126928, 0.126928, 18000, 0], abs=1e-6
    )


def test_epoch_loss_weights_batches_by_row_count_not_class_weight(spark, outputs):
    runs_df = spark.createDataFrame(
        [(1, [0.75, 1.5])], "run_id BIGINT, loss_weights ARRAY<DOUBLE>"
    )
    stats_df = metrics.weighted_class_stats(outputs, runs_df)
    assert_same_rows(
        metrics.batch_loss(stats_df).select("batch_no", "loss"),
        [(0, 0.917817), (1, 0.693147)],
        1e-6,
    )
    assert_same_rows(
        metrics.epoch_loss(stats_df), [(1, 0, "valid", 2, 3, 0.842927)], 1e-6
    )


def test_running_accuracy_accumulates_across_batches(outputs):
    accuracy_df = metrics.running_accuracy(metrics.score_outputs(outputs))
    assert collect_sorted_rows(accuracy_df.select("batch_no", "accuracy")) == [
        (0, 1 / 2),
        (1, 2 / 3),
    ]


def test_custom_loss_accepts_pandas_udf(outputs):
    @pandas_udf("double")
    def true_class_logit(logits: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series(
            [values[label] for values, label in zip(logits, labels, strict=True)]
        )

    result_df = metrics.evaluate_custom_loss(
        outputs, {"own logit, v1.0": true_class_logit}
    )
    assert_same_rows(result_df, [(1, 0, "own logit, v1.0", 3, 2 / 3, 2 / 3)])


def test_invalid_outputs_are_quarantined_once(spark, unusual_dir, tmp_path):
    outputs_df, runs_df = (
        read_table(spark, unusual_dir, name)
        for name in ("batch_outputs", "training_runs")
    )
    metrics.history_from_outputs(outputs_df, runs_df, str(tmp_path))
    n_skipped = sum(
        row.n_skipped for row in queries.accuracy(spark, unusual_dir).collect()
    )
    assert spark.read.parquet(str(tmp_path)).count() == n_skipped > 0


@pytest.mark.parametrize("tables", ["data_dir", "unusual_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    losses = defaultdict(list)
    for row in queries.cross_entropy(spark, folder).dropna().collect():
        losses[row.run_id, row.phase].append(row.loss)
    for run_id, phase, n_rows, *quantiles in queries.approx_loss_quantiles(
        spark, folder
    ).collect():
        sorted_losses = sorted(losses.pop((run_id, phase)))
        assert n_rows == len(sorted_losses) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * n_rows), 1)
            max_rank = min(math.ceil((probability + 0.005) * n_rows) + 1, n_rows)
            assert (
                sorted_losses[min_rank - 1] - 1e-6
                <= value
                <= sorted_losses[max_rank - 1] + 1e-6
            )
    assert not losses


def test_large_log_is_deduplicated_in_one_shuffle(spark, small_dir, as_if_large):
    plan = get_executed_plan(queries.epoch_loss(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*example_id", plan)) == 1
