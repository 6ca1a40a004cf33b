"""Tests for early stopping, best-epoch selection, learning rate schedules and merging resumed runs."""

import itertools

import pytest

from pixloom.operators import history
from pixloom.plans import history_sql
from pixloom.sources.tables import SCHEMAS, read_table
from pixloom.storage import list_names
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


def make_epoch_history_df(spark, accuracies, attempt=0, first=0):
    rows = [
        (1, attempt, epoch, None, None, 1 - value, value, None)
        for epoch, value in enumerate(accuracies, first)
    ]
    return spark.createDataFrame(rows, SCHEMAS["epoch_history"])


@pytest.mark.parametrize(("mode", "best"), [("max", 0.62), ("min", 0.38)])
def test_best_score_ignores_improvements_below_min_delta(spark, mode, best):
    runs_df = spark.createDataFrame(
        [(1, mode, 2, 0.1)],
        "run_id BIGINT, stop_mode STRING, patience INT, min_delta DOUBLE",
    )
    decisions_df = history.early_stopping(
        make_epoch_history_df(spark, [0.50, 0.55, 0.62, 0.65, 0.70, 0.99]), runs_df
    )
    assert_same_rows(decisions_df, [(1, 0, "stopped", 2, best, 2, 4)])


def test_small_improvement_is_saved_except_in_stop_epoch(spark):
    saved_df = history.best_epoch(
        make_epoch_history_df(
            spark, [0.5, 0.50001, 0.5, 0.5, 0.5, 0.5, 0.5, 0.50002, 0.9]
        )
    )
    assert collect_sorted_rows(saved_df) == [
        (1, 0, 0, 0.5, 0.0, False),
        (1, 0, 1, 0.50001, 0.5, True),
    ]


def test_early_stopping_is_independent_of_block_size(spark, unusual_dir):
    history_df, runs_df = (
        read_table(spark, unusual_dir, name)
        for name in ("epoch_history", "training_runs")
    )
    blockwise = history.early_stopping(history_df, runs_df, epochs_per_block=8)
    assert_matches_sql(blockwise, history_sql.STOP_DECISIONS_SQL, unusual_dir)
    expected = history.early_stopping_sweep(history_df, [2, 12], [0, 0.1]).collect()
    blockwise = history.early_stopping_sweep(
        history_df, [2, 12], [0, 0.1], epochs_per_block=8
    ).collect()
    assert list(itertools.chain(*sorted(blockwise))) == pytest.approx(
        list(itertools.chain(*sorted(expected)))
    )


def test_blockwise_cosine_schedule_matches_sql(spark, unusual_dir):
    schedule_df = history.cosine_schedule(
        read_table(spark, unusual_dir, "training_runs"), epochs_per_block=7
    )
    assert_matches_sql(schedule_df, history_sql.LEARNING_RATES_SQL, unusual_dir)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_resumed_history_deletes_stale_epochs(spark, tmp_path, order):
    attempts = make_epoch_history_df(
        spark, [0.1, 0.2, 0.3, 0.4, 0.5]
    ), make_epoch_history_df(spark, [0.9], attempt=1, first=2)
    curves = history.curve_table(spark, str(tmp_path))
    for attempt in order:
        history.merge_resumed_history(curves, attempts[attempt])
    assert collect_sorted_rows(
        curves.read().select("epoch", "attempt", "valid_acc")
    ) == [(0, 0, 0.1), (1, 0, 0.2), (2, 1, 0.9)]

    files_before = list_names(curves.path)
    history.merge_resumed_history(curves, attempts[0].union(attempts[1]))
    assert list_names(curves.path) == files_before
