"""Hyperparameter search: configuration draws, candidate scoring and rung pruning.

* :func:`sample_configurations` draws configurations from the search space
  with MD5 uniforms u(tag, k), so a draw never depends on partitioning.
* :func:`score_candidates` ranks candidates by the ratio of Parzen densities
  of the good and the other complete trials (tree-structured Parzen
  estimator, Bergstra et al. 2011).
* :func:`successive_halving` decides keep or prune per trial and rung
  (Li et al. 2018), from the validation losses the trials reported.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sphaera.functions.hashing import uniform
from sphaera.operators.ranking import rank_by_value
from sphaera.operators.study import complete_with_value, unique_epochs
from sphaera.session import checkpoint_root

# The search space: log-uniform learning rate and weight decay, categorical batch size and
# width type, integer layers and units, uniform dropout.
LR_RANGE = (1e-5, 1e-2)
WD_RANGE = (1e-6, 1e-3)
BATCH_SIZES = [64, 128, 256, 512]
LAYER_RANGE = (1, 10)
UNIT_RANGE = (32, 1024)
WIDTH_TYPES = ["constant", "downward", "upward"]
DROPOUT_RANGE = (0.0, 0.5)


def configuration_columns(key: str = "candidate", layer_range: tuple[int, int] = LAYER_RANGE,
                          unit_range: tuple[int, int] = UNIT_RANGE) -> list:
    """Columns of a configuration drawn from the search space for integer key ``key``."""
    def pick(values, tag):
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, (F.floor(uniform(tag, key) * len(values)) + 1).cast("int"))

    lr = F.pow(F.lit(10.0), F.lit(math.log10(LR_RANGE[0])) + uniform("lr", key) * (math.log10(LR_RANGE[1]) - math.log10(LR_RANGE[0])))
    wd = F.pow(F.lit(10.0), F.lit(math.log10(WD_RANGE[0])) + uniform("weight_decay", key) * (math.log10(WD_RANGE[1]) - math.log10(WD_RANGE[0])))
    layers = (F.lit(layer_range[0]) + F.floor(uniform("hidden_layers", key) * (layer_range[1] - layer_range[0] + 1))).cast("int")
    units = (F.lit(unit_range[0]) + F.floor(uniform("hidden_units", key) * (unit_range[1] - unit_range[0] + 1))).cast("int")
    drop = F.lit(DROPOUT_RANGE[0]) + uniform("drop_out", key) * (DROPOUT_RANGE[1] - DROPOUT_RANGE[0])
    return [
        lr.alias("lr"), pick(BATCH_SIZES, "batch_size").cast("int").alias("batch_size"), wd.alias("weight_decay"),
        layers.alias("hidden_layers"), units.alias("hidden_units"), pick(WIDTH_TYPES, "width_type").alias("width_type"),
        drop.alias("drop_out"),
    ]


def sample_configurations(spark: SparkSession, n: int, offset: int = 0, layer_range: tuple[int, int] = LAYER_RANGE,
                          unit_range: tuple[int, int] = UNIT_RANGE) -> DataFrame:
    """``n`` configurations with keys offset … offset + n − 1, drawn with u(parameter, key)."""
    return spark.range(offset, offset + n).select(
        F.col("id").alias("candidate"), *configuration_columns("id", layer_range, unit_range)
    )


def study_configurations(studies: DataFrame, n: int = 24) -> DataFrame:
    """The configurations with keys 0 to n − 1 for every study of kind 'tuning'; all studies get the same ones."""
    tuning = studies.where("kind = 'tuning'").select("study_id").distinct()
    keyed = tuning.withColumn("candidate", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    return keyed.select("study_id", "candidate", *configuration_columns("candidate"))


def _unit(col: str, lo: float, hi: float, log: bool = False):
    c = F.log10(col) if log else F.col(col)
    return (c - F.lit(lo)) / F.lit(hi - lo)


UNIT_PARAMS = [
    ("lr", -5.0, -2.0, True), ("weight_decay", -6.0, -3.0, True), ("hidden_layers", 1.0, 10.0, False),
    ("hidden_units", 32.0, 1024.0, False), ("drop_out", 0.0, 0.5, False),
]
CATEGORICAL = [("width_type", len(WIDTH_TYPES)), ("batch_size", len(BATCH_SIZES))]


def score_candidates(current: DataFrame, studies: DataFrame, candidates: DataFrame, min_trials: int = 10) -> DataFrame:
    """Rank candidates per tuning study by ln l(x) − ln g(x).

    l and g are Parzen densities over the good trials (the best
    min(ceil(m/10), 25) complete trials) and the rest: a product of Gaussian
    kernels of bandwidth 0.2·s^(−1/9) on parameters mapped to [0, 1], times
    categorical weights (1 + 1/s)/(1 + q/s) on a match and (1/s)/(1 + q/s)
    otherwise. Candidates are one wave's generated set, so each trial row is scored against all of them
    without a join; work grows linearly with the trials.
    """
    checkpoint_root(current.sparkSession)
    tuning = studies.where(F.col("kind") == "tuning").select("study_id")
    done = complete_with_value(current).join(F.broadcast(tuning), "study_id", "left_semi")
    sizes = done.groupBy("study_id").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") > min_trials)
    # The ranked trials (one row per complete trial) feed several steps; the checkpoint cuts their lineage.
    ranked = rank_by_value(done.join(sizes, "study_id"), ["study_id"], "value", ["trial_number"], "_r").checkpoint()
    n_good = F.least(F.ceil(F.col("m") / 10.0), F.lit(25))
    trials = ranked.withColumn("grp", F.when(F.col("_r") < n_good, F.lit("good")).otherwise(F.lit("bad")))
    set_sizes = trials.groupBy("study_id", "grp").agg(F.count(F.lit(1)).alias("s"))
    t_cols = [_unit(c, lo, hi, log).alias(f"t_{c}") for c, lo, hi, log in UNIT_PARAMS]
    t = trials.join(set_sizes, ["study_id", "grp"]).select(
        "study_id", "grp", "s", *t_cols, *[F.col(c).cast("string").alias(f"t_{c}") for c, _ in CATEGORICAL]
    )
    x_cols = [_unit(c, lo, hi, log).alias(f"x_{c}") for c, lo, hi, log in UNIT_PARAMS]
    x_rows = candidates.select("candidate", *x_cols, *[F.col(c).cast("string").alias(f"x_{c}") for c, _ in CATEGORICAL]).collect()
    # The fixed, small candidate set travels as a literal array; each trial row is scored against it.
    cand_array = F.array(*[
        F.struct(*[F.lit(r[k]).alias(k) for k in r.asDict()]) for r in x_rows
    ]) if x_rows else F.array()
    pairs = t.select("*", F.explode(cand_array).alias("_c")).select("*", "_c.*").drop("_c")
    s = F.col("s").cast("double")
    h = F.lit(0.2) * F.pow(s, F.lit(-1.0 / 9.0))
    log_term = F.lit(0.0)
    for c, *_ in UNIT_PARAMS:
        z = (F.col(f"x_{c}") - F.col(f"t_{c}")) / h
        log_term = log_term - 0.5 * z * z - F.log(h * F.lit(math.sqrt(2 * math.pi)))
    for c, q in CATEGORICAL:
        match = F.col(f"x_{c}") == F.col(f"t_{c}")
        w = F.when(match, (1.0 + 1.0 / s) / (1.0 + q / s)).otherwise((1.0 / s) / (1.0 + q / s))
        log_term = log_term + F.log(w)
    dens = pairs.groupBy("study_id", "candidate", "grp").agg(F.avg(F.exp(log_term)).alias("d"))
    wide = dens.groupBy("study_id", "candidate").agg(
        F.max(F.when(F.col("grp") == "good", F.col("d"))).alias("dg"),
        F.max(F.when(F.col("grp") == "bad", F.col("d"))).alias("db"),
    )
    scored = wide.select("study_id", "candidate", (F.log("dg") - F.log("db")).alias("score"))
    w = Window.partitionBy("study_id").orderBy(F.col("score").desc_nulls_last(), "candidate")
    return scored.select("study_id", "candidate", "score", F.row_number().over(w).cast("int").alias("rank"))


def bracket_of(trial_number) -> F.Column:
    """Bracket 0, 1 or 2 from u('bracket', trial_number), cut at 0.4 and 0.7."""
    u = uniform("bracket", trial_number)
    return F.when(u < 0.4, F.lit(0)).when(u < 0.7, F.lit(1)).otherwise(F.lit(2))


RUNGS = {0: [25, 50], 1: [50], 2: []}


def successive_halving(current: DataFrame, epochs: DataFrame, studies: DataFrame, rungs: dict[int, list[int]] | None = None) -> DataFrame:
    """Keep or prune per trial at each rung of its bracket.

    Participants of a rung are the trials of the same study and bracket that
    reported that step and were kept at every earlier rung; the best
    max(1, m div 2) are kept (ties: smaller trial_number) and a NaN value is
    always pruned. Rungs are resolved in step order, each a bucketed ranking.
    """
    rungs = RUNGS if rungs is None else rungs
    checkpoint_root(current.sparkSession)
    tuning = studies.where(F.col("kind") == "tuning").select("study_id")
    # Each rung reads these small tables several times; checkpoints cut the lineage back to the raw tables.
    trials = current.join(F.broadcast(tuning), "study_id", "left_semi").select(
        "trial_id", "study_id", "trial_number", bracket_of(F.col("trial_number")).alias("bracket")
    ).checkpoint()
    steps = sorted({s for ss in rungs.values() for s in ss})
    reported = unique_epochs(epochs).where(F.col("epoch").isin([s + 1 for s in steps])).select(
        "trial_id", (F.col("epoch") - 1).alias("step"), F.col("val_loss").alias("value")
    ).checkpoint()
    alive = trials
    out = []
    for step in steps:
        brackets = [b for b, ss in rungs.items() if step in ss]
        if not brackets:
            continue
        part = alive.where(F.col("bracket").isin(brackets)).join(reported.where(F.col("step") == step), "trial_id")
        counts = part.groupBy("study_id", "bracket").agg(F.count(F.lit(1)).alias("n_participants"))
        ranked = rank_by_value(part, ["study_id", "bracket"], "value", ["trial_number"], "_r").join(counts, ["study_id", "bracket"])
        keep_n = F.greatest(F.lit(1), F.floor(F.col("n_participants") / 2))
        decided = ranked.select(
            "trial_id", "study_id", "trial_number", "bracket", F.lit(step).cast("int").alias("step"), "value",
            (F.col("_r") + 1).cast("int").alias("rank"), "n_participants",
            F.when((F.col("_r") < keep_n) & ~F.isnan("value"), F.lit("keep")).otherwise(F.lit("prune")).alias("decision"),
        ).checkpoint()
        out.append(decided)
        # A later rung admits only trials kept here; brackets without this rung are unaffected.
        kept = decided.where(F.col("decision") == "keep").select("trial_id")
        alive = alive.where(~F.col("bracket").isin(brackets)).unionByName(
            alive.where(F.col("bracket").isin(brackets)).join(kept, "trial_id", "left_semi")
        )
    if not out:
        return current.sparkSession.createDataFrame(
            [], "study_id bigint, trial_number bigint, bracket int, step int, value double, rank int, n_participants bigint, decision string"
        )
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.select("study_id", "trial_number", "bracket", "step", "value", "rank", "n_participants", "decision")
