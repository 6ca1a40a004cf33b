"""Tests that every query with a SQL equivalent matches DuckDB on the standard and edge-case tables."""

import re

import pytest

from pixloom.plans import (
    checkpoints,
    checkpoints_sql,
    datasets,
    datasets_sql,
    history,
    history_sql,
    labels,
    labels_sql,
    metrics,
    metrics_sql,
    scoring,
    scoring_sql,
    submissions,
    submissions_sql,
)
from tests.comparing import assert_matches_sql, get_executed_plan

SQL_BY_QUERY = {
    datasets.filter_extensions: datasets_sql.IMAGE_ENTRIES_SQL,
    datasets.id_from_path: datasets_sql.FILE_IDS_SQL,
    datasets.label_from_name: datasets_sql.NAME_LABELS_SQL,
    datasets.build_manifest: datasets_sql.MANIFEST_SQL,
    datasets.count_folder_labels: datasets_sql.FOLDER_LABEL_COUNTS_SQL,
    datasets.label_histogram: datasets_sql.LABEL_HISTOGRAM_SQL,
    datasets.dataset_size: datasets_sql.DATASET_SIZES_SQL,
    datasets.take_by_index: datasets_sql.INDEX_LOOKUPS_SQL,
    datasets.assign_batches: datasets_sql.FOLDER_BATCHES_SQL,
    labels.check_label_domain: labels_sql.LABEL_DOMAINS_SQL,
    labels.class_weights_balanced: labels_sql.BALANCED_WEIGHTS_SQL,
    metrics.argmax_class: metrics_sql.PREDICTED_CLASSES_SQL,
    metrics.cross_entropy: metrics_sql.SAMPLE_LOSSES_SQL,
    metrics.attach_class_weights: metrics_sql.SAMPLE_WEIGHTS_SQL,
    metrics.accuracy: metrics_sql.ACCURACY_SQL,
    metrics.running_accuracy: metrics_sql.RUNNING_ACCURACY_SQL,
    metrics.accuracy_by_class: metrics_sql.CLASS_ACCURACY_SQL,
    metrics.batch_loss: metrics_sql.BATCH_LOSSES_SQL,
    metrics.epoch_loss: metrics_sql.EPOCH_LOSSES_SQL,
    metrics.evaluate_custom_loss: metrics_sql.CUSTOM_LOSSES_SQL,
    metrics.history_from_outputs: metrics_sql.TRAINING_CURVES_SQL,
    history.early_stopping: history_sql.STOP_DECISIONS_SQL,
    history.early_stopping_sweep: history_sql.STOPPING_SWEEP_SQL,
    history.best_epoch: history_sql.SAVED_EPOCHS_SQL,
    history.best_run_per_dataset: history_sql.TOP_RUNS_SQL,
    history.cosine_schedule: history_sql.LEARNING_RATES_SQL,
    history.merge_resumed_history: history_sql.MERGED_CURVES_SQL,
    checkpoints.save_checkpoint: checkpoints_sql.STORED_CHECKPOINTS_SQL,
    checkpoints.load_checkpoint: checkpoints_sql.RESUME_STATES_SQL,
    checkpoints.load_scoring_weights: checkpoints_sql.SCORING_WEIGHTS_SQL,
    scoring.head_logits: scoring_sql.HEAD_LOGITS_SQL,
    scoring.predict: scoring_sql.HEAD_PREDICTIONS_SQL,
    scoring.validate_epoch: scoring_sql.HEAD_VALIDATION_SQL,
    scoring.validate_checkpoints: scoring_sql.CHECKPOINT_VALIDATION_SQL,
    scoring.predict_with_best_checkpoint: scoring_sql.BEST_CHECKPOINT_PREDICTIONS_SQL,
    submissions.map_labels: submissions_sql.MAPPED_LABELS_SQL,
    submissions.coerce_ids: submissions_sql.COERCED_IDS_SQL,
    submissions.sort_predictions: submissions_sql.SORTED_LINES_SQL,
    submissions.preview_predictions: submissions_sql.FIRST_LINES_SQL,
    submissions.prediction_distribution: submissions_sql.CLASS_SHARES_SQL,
    submissions.reconcile_counts: submissions_sql.RECONCILED_COUNTS_SQL,
    submissions.profile_predictions: submissions_sql.SUBMISSION_PROFILES_SQL,
    submissions.write_predictions: submissions_sql.WRITTEN_LINES_SQL,
    submissions.export_versioned: submissions_sql.VERSIONED_FILES_SQL,
    submissions.upsert_latest_predictions: submissions_sql.LATEST_LABELS_SQL,
}


@pytest.mark.parametrize("tables", ["data_dir", "unusual_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    result_df = query(spark, folder)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
