"""One function per job of the workload, each taking (spark, data_dir).

``data_dir`` is a folder holding the workload's Parquet tables. Every job
returns its result as a DataFrame; jobs whose result is also a stored table
write it under a fresh run folder of the session's checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sphaera.operators import cleaning, features, metrics, network, profiling, saved_models, scaling, search, splitting, study
from sphaera.plans.samples import SampleStages
from sphaera.session import new_run_dir
from sphaera.sources import csv_files, npy, stores
from sphaera.tables import materialize, read_table, write_predictions

# Samples -------------------------------------------------------------------------------


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned samples; the quarantine of rejected rows is written beside them."""
    return SampleStages(spark, data_dir).clean


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return SampleStages(spark, data_dir).splits


def fit_and_scale_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return SampleStages(spark, data_dir).scaled


def describe_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_splits(SampleStages(spark, data_dir).rows)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.split_sizes(SampleStages(spark, data_dir).splits)


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    st = SampleStages(spark, data_dir)
    return splitting.preview_samples(st.clean, st.splits, n=5)


def assign_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.assign_minibatches(SampleStages(spark, data_dir).splits, batch_size=512, epoch=1)


def _fit(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    stats = SampleStages(spark, data_dir).scaler(method)
    return stats


def fit_minmax_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir, "minmax").select("dataset", "column_name", "method", "center", "scale")


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir, "robust").select("dataset", "column_name", "method", "center", "scale")


def scale_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sample scaled by each method; the statistics of all methods are written as one table."""
    st = SampleStages(spark, data_dir)
    stats = reduce(DataFrame.unionByName, [st.scaler(m) for m in scaling.METHODS])
    return scaling.scale_by_methods(st.rows, materialize(stats, f"{new_run_dir(spark, 'scale_by_method')}/statistics"))


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.fit_robust_approx(SampleStages(spark, data_dir).rows)


def fit_power_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    st = SampleStages(spark, data_dir)
    return st.scaler("power").select("dataset", "column_name", "lambda", "center", "scale")


def profile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    st = SampleStages(spark, data_dir)
    out = new_run_dir(spark, "profile_splits")
    stats, outliers = profiling.profile_splits(st.rows, st.scaled, out_dir=out)
    outliers.write.parquet(f"{out}/outliers")
    profiling.density_curves(st.scaled).write.parquet(f"{out}/density_curves")
    return stats


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_curves(SampleStages(spark, data_dir).scaled)


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_density_curves(SampleStages(spark, data_dir).scaled)


def campaign_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = SampleStages(spark, data_dir)
    return cleaning.campaign_quality_report(st.raw, st.clean)


def campaign_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every campaign's features and target from the training split of its feature set."""
    st = SampleStages(spark, data_dir)
    return profiling.campaign_drift(st.rows, st.scaler("standard"), new_run_dir(spark, "campaign_drift"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_arrival_report(read_table(spark, data_dir, "samples"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_counts(read_table(spark, data_dir, "samples"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_values(SampleStages(spark, data_dir).clean)


def approx_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_distinct_samples(read_table(spark, data_dir, "samples"))


# Scored predictions ---------------------------------------------------------------------


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_rows(read_table(spark, data_dir, "predictions"))


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    report, unreadable = metrics.evaluate_predictions(read_table(spark, data_dir, "predictions"))
    unreadable.write.parquet(new_run_dir(spark, "unreadable_raw_text"))
    return report


def regression_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_losses(_scored(spark, data_dir))


def tolerance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tolerance_accuracy(_scored(spark, data_dir), tol=0.1)


def relative_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.relative_errors(_scored(spark, data_dir)).select("trial_id", "smape", "nmae", "n_undefined")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.residuals(_scored(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.residual_histogram(_scored(spark, data_dir), bins=30)


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.normal_qq(_scored(spark, data_dir))


def _scored_with_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = SampleStages(spark, data_dir).clean
    return metrics.with_sample_angles(_scored(spark, data_dir), clean)


def model_error_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.model_error_by_factor(_scored_with_samples(spark, data_dir))


def error_by_angle_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_by_angle_bins(_scored_with_samples(spark, data_dir))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_error_quantiles(_scored(spark, data_dir))


def batch_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = study.current_trials(read_table(spark, data_dir, "trials"))
    return metrics.batch_epoch_metrics(_scored(spark, data_dir), cur)


# Studies -------------------------------------------------------------------------------


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.current_trials(read_table(spark, data_dir, "trials"))


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.study_report(
        _current(spark, data_dir), read_table(spark, data_dir, "epochs"), read_table(spark, data_dir, "studies")
    )


def _report_with_set(spark: SparkSession, data_dir: str) -> DataFrame:
    studies = read_table(spark, data_dir, "studies").select("study_id", "feature_set", "kind")
    return _report(spark, data_dir).join(F.broadcast(studies), "study_id")


def model_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.model_sizes(_current(spark, data_dir), read_table(spark, data_dir, "studies"))


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study summaries, written as one summary CSV and one best-parameter CSV per study."""
    report = _report(spark, data_dir)
    out = new_run_dir(spark, "study_report")
    csv_files.write_study_summaries(report, f"{out}/summaries")
    csv_files.write_best_parameters(study.best_trial(_current(spark, data_dir)), f"{out}/best_parameters")
    study.trial_state_counts(_current(spark, data_dir), read_table(spark, data_dir, "studies")).write.parquet(f"{out}/state_counts")
    return report


def trial_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.trial_state_counts(_current(spark, data_dir), read_table(spark, data_dir, "studies"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.best_trial(_current(spark, data_dir))


def top_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.top_trials(_report_with_set(spark, data_dir), n=10)


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.trial_history(read_table(spark, data_dir, "epochs"))


def threshold_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.threshold_epochs(read_table(spark, data_dir, "epochs"), limit=3.0)


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.best_epochs(read_table(spark, data_dir, "epochs"))


def optimization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.optimization_history(_current(spark, data_dir))


def loss_by_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.loss_by_trial(_report(spark, data_dir))


def trial_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.trial_curves(_current(spark, data_dir), read_table(spark, data_dir, "epochs"))


def param_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.param_slices(_current(spark, data_dir))


def trial_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.trial_timeline(_current(spark, data_dir))


def param_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.param_importance(_current(spark, data_dir))


def param_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.param_frequencies(_current(spark, data_dir))


def parallel_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.parallel_coordinates(_report(spark, data_dir))


def shared_parallel_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.shared_parallel_axes(_report(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _report_with_set(spark, data_dir).where(F.col("kind") == "tuning")
    return study.compare_feature_sets(rows, n=10)


def study_compute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.study_compute_report(_current(spark, data_dir), read_table(spark, data_dir, "epochs"))


def time_to_target_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.time_to_target_by_study(_current(spark, data_dir), read_table(spark, data_dir, "epochs"))


def upsert_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every trial snapshot into a trial table keyed by trial_id; newer updated_at wins."""
    store = new_run_dir(spark, "trial_table")
    return stores.merge_latest(read_table(spark, data_dir, "trials"), store, "trial_id", "updated_at").select(*study.TRIAL_COLUMNS)


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.best_checkpoint(read_table(spark, data_dir, "epochs"), read_table(spark, data_dir, "weights"))


# Networks ------------------------------------------------------------------------------


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.checkpoint_catalog(
        read_table(spark, data_dir, "weights"), read_table(spark, data_dir, "trials"), read_table(spark, data_dir, "studies")
    )


def _latest_models(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Every trial's latest checkpoint; refused ones are also written below ``out``."""
    latest = network.latest_checkpoints(_catalog(spark, data_dir))
    latest.where(F.col("reason").isNotNull()).write.parquet(f"{out}/refused_checkpoints")
    return latest


def score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial's latest checkpoint scored on the test split; results and refused checkpoints are written."""
    st = SampleStages(spark, data_dir)
    out = new_run_dir(spark, "score_test_split")
    scored = network.score_split(
        st.scaled, scaling.target_stats(st.scaler("standard")), read_table(spark, data_dir, "weights"), _latest_models(spark, data_dir, out), out, "test"
    )
    return write_predictions(network.with_raw_text(scored), f"{out}/test_scores").select(
        "trial_id", "epoch", "sample_id", "true_scaled", "pred_scaled", "true_raw", "pred_raw"
    )


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.validate_checkpoints(
        SampleStages(spark, data_dir).scaled, read_table(spark, data_dir, "weights"), _catalog(spark, data_dir),
        new_run_dir(spark, "validate_checkpoints"),
    )


def prediction_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs, target and predictions of every test sample, by the best complete saved model of each study."""
    st = SampleStages(spark, data_dir)
    stats = st.scaler("standard")
    best = network.best_models(read_table(spark, data_dir, "trials"), _catalog(spark, data_dir), "study_id", ["COMPLETE"])
    test = st.clean.join(st.splits.where("split = 'test'").select("sample_id"), "sample_id")
    out = new_run_dir(spark, "prediction_results")
    results = network.prediction_results(
        scaling.apply_scaler(scaling.with_features(test), stats), scaling.target_stats(stats), read_table(spark, data_dir, "weights"),
        materialize(best, f"{out}/models"), out,
    )
    return materialize(results, f"{out}/predictions")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every trial's latest checkpoint relies on each feature, on the test split."""
    st = SampleStages(spark, data_dir)
    test = st.scaled.where("split = 'test'").join(st.splits.select("sample_id", "position"), "sample_id")
    return network.feature_importance(
        test, read_table(spark, data_dir, "weights"), network.latest_checkpoints(_catalog(spark, data_dir)),
        new_run_dir(spark, "feature_importance"),
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error margin of every saved model and its coverage; the test predictions are written with their bounds."""
    st = SampleStages(spark, data_dir)
    stats = st.scaler("standard")
    report, _ = saved_models.prediction_intervals(
        scaling.apply_scaler(st.rows, stats), stats, read_table(spark, data_dir, "weights"),
        network.latest_checkpoints(_catalog(spark, data_dir)), new_run_dir(spark, "prediction_intervals"),
    )
    return report


def ensemble_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_models.ensemble_errors(
        SampleStages(spark, data_dir).scaled, _current(spark, data_dir), read_table(spark, data_dir, "weights"),
        network.latest_checkpoints(_catalog(spark, data_dir)), new_run_dir(spark, "ensemble_errors"),
    )


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature set's best saved model for raw features, written as a table."""
    best = network.best_models(read_table(spark, data_dir, "trials"), _catalog(spark, data_dir), "feature_set")
    stats = SampleStages(spark, data_dir).scaler("standard")
    return materialize(saved_models.publish_models(best, read_table(spark, data_dir, "weights"), stats), new_run_dir(spark, "published_models"))


def changes_since_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_models.changes_since_training(
        read_table(spark, data_dir, "samples"), _current(spark, data_dir), read_table(spark, data_dir, "studies"), read_table(spark, data_dir, "weights")
    )


def predict_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every row of the delivered array files, by the best saved model of their feature set."""
    best = network.best_models(read_table(spark, data_dir, "trials"), _catalog(spark, data_dir), "feature_set")
    out = new_run_dir(spark, "predict_array_files")
    predicted = network.predict_array_rows(
        ingest_npy_files(spark, data_dir), SampleStages(spark, data_dir).scaler("standard"), read_table(spark, data_dir, "weights"),
        materialize(best, f"{out}/models"), out,
    )
    return materialize(predicted, f"{out}/predictions")


def test_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = SampleStages(spark, data_dir)
    out = new_run_dir(spark, "test_error_report")
    return network.test_error_report(
        st.scaled, scaling.target_stats(st.scaler("standard")), read_table(spark, data_dir, "weights"), _latest_models(spark, data_dir, out), out
    )


def response_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    st = SampleStages(spark, data_dir)
    catalog = _catalog(spark, data_dir)
    chosen = network.best_models(read_table(spark, data_dir, "trials"), catalog, "feature_set").where("feature_set = 'X3'")
    out = new_run_dir(spark, "response_surface")
    return network.response_surface(
        spark, st.clean, st.scaler("standard"), read_table(spark, data_dir, "weights"), materialize(chosen, f"{out}/models"), out,
        gridsize=500, u_fac=100.0,
    )


def checkpoint_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all checkpoints to a store keyed by study, trial and epoch (twice, as a retry would), then load each trial's latest."""
    weights = network.unique_weights(read_table(spark, data_dir, "weights"))
    owners = study.current_trials(read_table(spark, data_dir, "trials")).select("trial_id", "study_id")
    rows = weights.join(owners, "trial_id")
    store = new_run_dir(spark, "checkpoint_store")
    stores.write_checkpoints(rows, store)
    stores.write_checkpoints(rows, store)
    keys = materialize(stores.latest_checkpoint_keys(spark, store), new_run_dir(spark, "latest_checkpoints"))
    return stores.load_checkpoints(spark, store, keys).select(
        "trial_id", "layer", "study_id", "epoch", "n_in", "n_out", "weight", "bias"
    )


# Array files and features ----------------------------------------------------------------


def ingest_npy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest delivery of every array file; files are decoded once, unreadable ones quarantined."""
    out = new_run_dir(spark, "npy_ingest")
    files = npy.latest_files(read_table(spark, data_dir, "npy_files"))
    rows, bad = npy.pair_files(materialize(npy.decode_files(files), f"{out}/decoded"))
    bad.write.parquet(f"{out}/quarantine")
    return materialize(rows, f"{out}/rows")


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.name_features(ingest_npy_files(spark, data_dir))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.assemble_feature_vectors(SampleStages(spark, data_dir).scaled)


def slice_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.slice_by_factor(SampleStages(spark, data_dir).clean, u=100.0)


def radial_point_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = SampleStages(spark, data_dir).clean
    return features.radial_point_cloud(read_table(spark, data_dir, "predictions"), clean)


# Search ------------------------------------------------------------------------------------


def sample_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 24 candidate configurations of every tuning study."""
    return search.study_configurations(read_table(spark, data_dir, "studies"), n=24)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates that :func:`sample_configurations` draws, for every tuning study."""
    return search.score_candidates(
        _current(spark, data_dir), read_table(spark, data_dir, "studies"), search.sample_configurations(spark, 24)
    )


def successive_halving(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.successive_halving(
        _current(spark, data_dir), read_table(spark, data_dir, "epochs"), read_table(spark, data_dir, "studies")
    )
