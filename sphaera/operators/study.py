"""Analytics over tuning studies: trials, per-epoch history and summaries.

Trials arrive as snapshots (an early RUNNING row and a later final one), and
epoch logs with repeats, so every job starts from :func:`current_trials` and
:func:`unique_epochs`. Per-trial windows are bounded by the epoch count of a
trial; per-study orderings use bucketed ranking, since one study may hold a
third of all trials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sphaera.functions.numeric import is_missing
from sphaera.operators.ranking import running_min

PARAMS = ["lr", "batch_size", "weight_decay", "hidden_layers", "hidden_units", "width_type", "drop_out"]
NUMERIC_PARAMS = ["lr", "batch_size", "weight_decay", "hidden_layers", "hidden_units", "drop_out"]
TRIAL_COLUMNS = [
    "trial_id", "study_id", "trial_number", "state", "value", "lr", "batch_size", "weight_decay", "hidden_layers",
    "hidden_units", "width_type", "drop_out", "datetime_start", "datetime_complete", "updated_at", "user_attrs",
]
METRICS = [f"{s}_{m}" for s in ("train", "val") for m in ("loss", "acc", "smape", "nmae", "mse", "r2")]
MAXIMISED = ("acc", "r2")
INPUT_WIDTHS = {"X3": 3, "X4": 4, "X1": 5, "X2": 6, "F-din": 8}


def current_trials(trials: DataFrame) -> DataFrame:
    """One row per trial_id: the snapshot with the latest updated_at.

    A RUNNING snapshot older than a final one never wins. The ``row_number() = 1``
    filter lets Spark keep only each task's best row per trial before the shuffle.
    """
    w = Window.partitionBy("trial_id").orderBy(F.col("updated_at").desc())
    return trials.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def unique_epochs(epochs: DataFrame) -> DataFrame:
    """One row per (trial_id, epoch); rows equal in both are copies."""
    return epochs.dropDuplicates(["trial_id", "epoch"])


def complete_with_value(current: DataFrame) -> DataFrame:
    return current.where((F.col("state") == "COMPLETE") & F.col("value").isNotNull() & ~F.isnan("value"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from start to end, microsecond exact; null when either is null."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(6e7)


def layer_widths(h: Column, layers: Column, width_type: Column) -> Column:
    """Hidden widths: h (constant), min(2048, h·2^i) (upward), max(64, h div 2^i) (downward)."""
    def width(i):
        p = F.pow(F.lit(2), i).cast("int")
        return (
            F.when(width_type == "constant", h)
            .when(width_type == "upward", F.least(F.lit(2048), h * p))
            .when(width_type == "downward", F.greatest(F.lit(64), F.floor(h / p).cast("int")))
        )
    seq = F.transform(F.sequence(F.lit(0), layers - 1), width)
    ok = h.isNotNull() & layers.isNotNull() & width_type.isin("constant", "upward", "downward")
    return F.when(ok & (layers >= 1), seq.cast("array<int>")).when(ok & (layers == 0), F.array().cast("array<int>"))


def parameter_count(d: Column, widths: Column) -> Column:
    """Σ (n_in + 1)·n_out over consecutive pairs of [d, widths…, 1]."""
    ins = F.concat(F.array(d.cast("long")), widths.cast("array<long>"))
    outs = F.concat(widths.cast("array<long>"), F.array(F.lit(1).cast("long")))
    terms = F.zip_with(ins, outs, lambda a, b: (a + 1) * b)
    total = F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.when(d.isNotNull() & widths.isNotNull() & F.forall(widths, lambda w: w.isNotNull()), total)


def input_width_of(feature_set: Column) -> Column:
    expr = None
    for name, w in INPUT_WIDTHS.items():
        expr = F.when(feature_set == name, F.lit(w)) if expr is None else expr.when(feature_set == name, F.lit(w))
    return expr.cast("int")


def model_sizes(current: DataFrame, studies: DataFrame) -> DataFrame:
    """Layer widths and parameter count of the network each trial configures."""
    s = studies.select("study_id", input_width_of(F.col("feature_set")).alias("input_width"))
    widths = layer_widths(F.col("hidden_units"), F.col("hidden_layers"), F.col("width_type"))
    return current.join(F.broadcast(s), "study_id", "left").select(
        "trial_id", "study_id", "trial_number", "input_width", widths.alias("widths"),
    ).withColumn("n_params", parameter_count(F.col("input_width"), F.col("widths")))


def study_report(current: DataFrame, epochs: DataFrame, studies: DataFrame) -> DataFrame:
    """One row per COMPLETE or PRUNED trial: parameters, size, best nMAE and R², objective, minutes."""
    finished = current.where(F.col("state").isin("COMPLETE", "PRUNED"))
    best = unique_epochs(epochs).groupBy("trial_id").agg(
        F.min(F.when(~F.isnan("val_nmae"), F.col("val_nmae"))).alias("nmae"),
        F.max(F.when(~F.isnan("val_r2"), F.col("val_r2"))).alias("r2"),
    )
    sizes = model_sizes(finished, studies).select("trial_id", "n_params")
    return finished.join(sizes, "trial_id").join(best, "trial_id", "left").select(
        "study_id", "trial_number",
        F.col("width_type").alias("st"), F.col("n_params").alias("nparams"),
        F.col("hidden_units").alias("nhu"), F.col("hidden_layers").alias("nhl"), "lr",
        F.col("batch_size").alias("bs"), F.col("weight_decay").alias("wd"), F.col("drop_out").alias("do"),
        "nmae", "r2", F.col("value").alias("val_loss"),
        minutes_between("datetime_start", "datetime_complete").alias("duration"),
    )


def trial_state_counts(current: DataFrame, studies: DataFrame) -> DataFrame:
    """Trials per study in total and by current state; zeros for a study without trials."""
    counts = current.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(F.col("state") == "COMPLETE").alias("n_complete"),
        F.count_if(F.col("state") == "PRUNED").alias("n_pruned"),
        F.count_if(F.col("state") == "FAIL").alias("n_fail"),
        F.count_if(F.col("state") == "RUNNING").alias("n_running"),
    )
    cols = ["n_trials", "n_complete", "n_pruned", "n_fail", "n_running"]
    return studies.select("study_id").join(counts, "study_id", "left").select(
        "study_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def best_trial(current: DataFrame) -> DataFrame:
    """Each study's COMPLETE trial with the lowest value (ties: smaller trial_number)."""
    w = Window.partitionBy("study_id").orderBy("value", "trial_number")
    return complete_with_value(current).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "study_id", "trial_number", "value", *PARAMS
    )


def top_trials(report_with_set: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best finished trials per feature set by val_loss (nulls last; ties study_id, trial_number)."""
    w = Window.partitionBy("feature_set").orderBy(F.col("val_loss").asc_nulls_last(), "study_id", "trial_number")
    return report_with_set.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "feature_set", F.col("rank").cast("int"), "study_id", "trial_number", "val_loss", "nmae", "duration"
    )


def trial_history(epochs: DataFrame) -> DataFrame:
    """One row per (trial, epoch) with step = epoch − 1 and all twelve metrics, NaN kept."""
    return unique_epochs(epochs).select(
        "trial_id", "epoch", (F.col("epoch") - 1).cast("int").alias("step"),
        "train_loss", "train_acc", "train_smape", "train_nmae", "train_mse", "train_r2",
        "val_loss", "val_acc", "val_smape", "val_nmae", "val_mse", "val_r2", "elapsed_min",
    )


def threshold_epochs(epochs: DataFrame, limit: float = 3.0) -> DataFrame:
    """Every epoch with validation nMAE ≤ limit (NaN never qualifies), flagging each trial's first."""
    hits = unique_epochs(epochs).where((F.col("val_nmae") <= limit) & ~F.isnan("val_nmae"))
    first = hits.groupBy("trial_id").agg(F.min("epoch").alias("_first"))
    return hits.join(first, "trial_id").select(
        "trial_id", "epoch", "val_nmae", "elapsed_min", (F.col("epoch") == F.col("_first")).alias("is_first")
    )


def best_epochs(epochs: DataFrame) -> DataFrame:
    """For each trial and metric: best value (min, or max for acc and r2; NaN ignored) and its first epoch."""
    u = unique_epochs(epochs)
    stacked = u.select(
        "trial_id", "epoch",
        F.stack(F.lit(len(METRICS)), *[x for m in METRICS for x in (F.lit(m), F.col(m))]).alias("metric", "v"),
    )
    sign = F.when(F.col("metric").endswith("_acc") | F.col("metric").endswith("_r2"), F.lit(-1.0)).otherwise(F.lit(1.0))
    keyed = stacked.select("trial_id", "metric", F.when(~F.isnan("v"), F.struct((sign * F.col("v")).alias("sv"), "epoch", "v")).alias("k"))
    best = keyed.groupBy("trial_id", "metric").agg(F.min("k").alias("b"))
    return best.select("trial_id", "metric", F.col("b.v").alias("best_value"), F.col("b.epoch").cast("int").alias("best_epoch"))


def optimization_history(current: DataFrame) -> DataFrame:
    """Each complete trial's value beside the best value so far in trial order."""
    c = complete_with_value(current).select("study_id", "trial_number", "value")
    return running_min(c, ["study_id"], "trial_number", "value", "best_so_far")


def loss_by_trial(report: DataFrame) -> DataFrame:
    """Loss and duration of each finished trial beside its study's minimum loss; an infinite loss counts, a missing one does not."""
    mins = report.where(~is_missing("val_loss")).groupBy("study_id").agg(F.min("val_loss").alias("study_min_loss"))
    return report.join(mins, "study_id", "left").select("study_id", "trial_number", "val_loss", "duration", "study_min_loss")


def trial_curves(current: DataFrame, epochs: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """For trials with number in [start, end): lowest validation loss and its step, and the study's best trial."""
    cur = current
    if start is not None:
        cur = cur.where(F.col("trial_number") >= start)
    if end is not None:
        cur = cur.where(F.col("trial_number") < end)
    u = unique_epochs(epochs)
    per = u.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(~F.isnan("val_loss"), F.struct("val_loss", "epoch"))).alias("_b"),
    )
    t = cur.select("trial_id", "study_id", "trial_number").join(per, "trial_id", "left").select(
        "study_id", "trial_number",
        F.coalesce(F.col("_n") > 0, F.lit(False)).alias("has_steps"),
        F.col("_b.val_loss").alias("min_val_loss"),
        (F.col("_b.epoch") - 1).cast("int").alias("min_step"),
    )
    best = t.where(F.col("min_val_loss").isNotNull()).groupBy("study_id").agg(
        F.min(F.struct("min_val_loss", "trial_number")).alias("_best")
    )
    return t.join(best, "study_id", "left").select(
        "study_id", "trial_number", "has_steps", "min_val_loss", "min_step",
        F.coalesce(F.col("_best.trial_number") == F.col("trial_number"), F.lit(False)).alias("is_best"),
    )


def param_slices(current: DataFrame) -> DataFrame:
    """(parameter, value, objective) rows of complete trials, numeric and text values apart."""
    c = complete_with_value(current)
    num = [x for p in NUMERIC_PARAMS for x in (F.lit(p), F.col(p).cast("double"), F.lit(None).cast("string"))]
    txt = [F.lit("width_type"), F.lit(None).cast("double"), F.col("width_type")]
    return c.select(
        "study_id", "trial_number", F.col("value").alias("objective"),
        F.stack(F.lit(len(PARAMS)), *num, *txt).alias("parameter", "num_value", "text_value"),
    ).where(F.col("num_value").isNotNull() | F.col("text_value").isNotNull()).select(
        "study_id", "trial_number", "parameter", "num_value", "text_value", "objective"
    )


def trial_timeline(current: DataFrame) -> DataFrame:
    """Start, end, duration in minutes and state of every trial."""
    return current.select(
        "study_id", "trial_number", "state", "datetime_start", "datetime_complete",
        minutes_between("datetime_start", "datetime_complete").alias("duration_min"),
    )


def _param_long(current: DataFrame) -> DataFrame:
    """Complete trials' parameters as rows: study_id, trial_number, objective, parameter, num, text."""
    return param_slices(current).select(
        "study_id", "trial_number", "objective", "parameter", F.col("num_value").alias("num"), F.col("text_value").alias("text")
    )


def param_importance(current: DataFrame, bins: int = 5) -> DataFrame:
    """Share of objective variance explained by each parameter's binned main effect, per study."""
    long = _param_long(current)
    sizes = long.select("study_id", "trial_number").distinct().groupBy("study_id").agg(F.count(F.lit(1)).alias("_m"))
    long = long.join(sizes.where(F.col("_m") >= 2), "study_id", "left_semi")
    logp = F.col("parameter").isin("lr", "weight_decay")
    x = F.when(logp, F.log10("num")).otherwise(F.col("num"))
    long = long.withColumn("x", x)
    ranges = long.groupBy("study_id", "parameter").agg(
        F.min("x").alias("_lo"), F.max("x").alias("_hi"), F.avg("objective").alias("_mean")
    )
    categorical = F.col("parameter").isin("width_type", "batch_size")
    bin_idx = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins), F.lit(bins - 1))
    )
    group = F.when(categorical, F.coalesce(F.col("text"), F.col("num").cast("string"))).otherwise(bin_idx.cast("string"))
    grouped = long.join(ranges, ["study_id", "parameter"]).groupBy("study_id", "parameter", group.alias("g"), "_mean").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("objective").alias("_gmean")
    )
    effects = grouped.groupBy("study_id", "parameter").agg(
        F.sum(F.col("_n") * (F.col("_gmean") - F.col("_mean")) ** 2).alias("effect")
    )
    totals = effects.groupBy("study_id").agg(F.sum("effect").alias("_total"))
    return effects.join(totals, "study_id").select(
        "study_id", "parameter", "effect", F.when(F.col("_total") != 0, F.col("effect") / F.col("_total")).alias("importance")
    )


def param_frequencies(current: DataFrame, bins: int = 20, max_unique: int = 20, digits: int = 3,
                      log: tuple[str, ...] = ()) -> DataFrame:
    """How often each parameter value was chosen per study: counts of values, or a histogram of rounded values.

    Parameters named in ``log`` get a histogram on log-spaced edges when their
    values are many: ``bins`` edges from the smallest to the largest positive
    value, so ``bins − 1`` buckets (values themselves, since rounding would
    zero small ones).
    """
    num = [x for p in NUMERIC_PARAMS for x in (F.lit(p), F.col(p).cast("double"), F.lit(None).cast("string"))]
    txt = [F.lit("width_type"), F.lit(None).cast("double"), F.col("width_type")]
    long = current.select(
        "study_id", F.stack(F.lit(len(PARAMS)), *num, *txt).alias("parameter", "num", "text")
    ).where(F.col("num").isNotNull() | F.col("text").isNotNull())
    long = long.withColumn("r", F.round("num", digits))

    texts = long.where(F.col("text").isNotNull()).groupBy("study_id", "parameter", "text").agg(F.count(F.lit(1)).alias("n_values"))
    tw = Window.partitionBy("study_id", "parameter").orderBy("text")
    text_rows = texts.select(
        "study_id", "parameter", F.lit("value").alias("kind"), (F.dense_rank().over(tw) - 1).cast("int").alias("bucket"),
        F.col("text").alias("text_value"), F.lit(None).cast("double").alias("num_value"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.col("n_values").cast("long"),
    )

    nums = long.where(F.col("num").isNotNull())
    info = nums.groupBy("study_id", "parameter").agg(
        F.count_distinct("num").alias("_distinct"), F.min("r").alias("_rmin"), F.max("r").alias("_rmax")
    )
    few = info.where(F.col("_distinct") <= max_unique)
    many = info.where(F.col("_distinct") > max_unique)
    counted = nums.join(few, ["study_id", "parameter"], "left_semi").groupBy("study_id", "parameter", "r").agg(
        F.count(F.lit(1)).alias("n_values")
    )
    vw = Window.partitionBy("study_id", "parameter").orderBy("r")
    value_rows = counted.select(
        "study_id", "parameter", F.lit("value").alias("kind"), (F.dense_rank().over(vw) - 1).cast("int").alias("bucket"),
        F.lit(None).cast("string").alias("text_value"), F.col("r").alias("num_value"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.col("n_values").cast("long"),
    )

    many_log = many.where(F.col("parameter").isin(*log)) if log else None
    many = many.where(~F.col("parameter").isin(*log)) if log else many
    same = F.col("_rmin") == F.col("_rmax")
    edges = many.select(
        "study_id", "parameter",
        F.when(same, F.col("_rmin") - 0.5).otherwise(F.col("_rmin")).alias("_lo"),
        F.when(same, F.col("_rmax") + 0.5).otherwise(F.col("_rmax")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    b = F.least(F.floor((F.col("r") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int")
    binned = nums.join(edges, ["study_id", "parameter"]).groupBy("study_id", "parameter", b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_values")
    )
    grid = edges.select("study_id", "parameter", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bucket"))
    bin_rows = grid.join(binned, ["study_id", "parameter", "bucket"], "left").select(
        "study_id", "parameter", F.lit("bin").alias("kind"), F.col("bucket").cast("int"),
        F.lit(None).cast("string").alias("text_value"), F.lit(None).cast("double").alias("num_value"),
        (F.col("_lo") + F.col("bucket") * F.col("_w")).alias("lo"),
        (F.col("_lo") + (F.col("bucket") + 1) * F.col("_w")).alias("hi"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
    )
    out = text_rows.unionByName(value_rows).unionByName(bin_rows)
    if many_log is not None:
        pos = nums.where(F.col("num") > 0).join(many_log.select("study_id", "parameter"), ["study_id", "parameter"], "left_semi")
        lim = pos.groupBy("study_id", "parameter").agg(F.log10(F.min("num")).alias("_lo"), F.log10(F.max("num")).alias("_hi"))
        lim = lim.withColumn("_w", F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / F.lit(float(bins - 1))).otherwise(F.lit(1.0)))
        lb = F.least(F.floor((F.log10("num") - F.col("_lo")) / F.col("_w")), F.lit(bins - 2)).cast("int")
        counted_log = pos.join(lim, ["study_id", "parameter"]).groupBy("study_id", "parameter", lb.alias("bucket")).agg(
            F.count(F.lit(1)).alias("n_values")
        )
        grid_log = lim.select("study_id", "parameter", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 2))).alias("bucket"))
        log_rows = grid_log.join(counted_log, ["study_id", "parameter", "bucket"], "left").select(
            "study_id", "parameter", F.lit("bin").alias("kind"), F.col("bucket").cast("int"),
            F.lit(None).cast("string").alias("text_value"), F.lit(None).cast("double").alias("num_value"),
            F.pow(F.lit(10.0), F.col("_lo") + F.col("bucket") * F.col("_w")).alias("lo"),
            F.pow(F.lit(10.0), F.col("_lo") + (F.col("bucket") + 1) * F.col("_w")).alias("hi"),
            F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        )
        out = out.unionByName(log_rows)
    return out


AXES = ["st", "nhu", "nhl", "lr", "bs", "wd", "do"]


def parallel_coordinates(report: DataFrame, ranges: dict[str, tuple[float, float]] | None = None,
                         colour_range: tuple[float, float] | None = None) -> DataFrame:
    """Positions of each finished trial on parallel parameter axes, coloured by nMAE.

    ``st`` and ``bs`` become 0-based codes of their sorted distinct values in
    the study; every other axis is rescaled onto the first axis's range. Axes
    named in ``ranges`` use those fixed bounds instead of the observed ones,
    and ``colour_range`` fixes the colour scale; values are not clipped.
    """
    codes = []
    for col, name in (("st", "_st_code"), ("bs", "_bs_code")):
        distinct = report.where(F.col(col).isNotNull()).select("study_id", col).distinct()
        w = Window.partitionBy("study_id").orderBy(col)
        codes.append(distinct.select("study_id", col, (F.dense_rank().over(w) - 1).cast("double").alias(name)))
    r = report.join(codes[0], ["study_id", "st"], "left").join(codes[1], ["study_id", "bs"], "left")
    raw = {"st": F.col("_st_code"), "nhu": F.col("nhu"), "nhl": F.col("nhl"), "lr": F.col("lr"),
           "bs": F.col("_bs_code"), "wd": F.col("wd"), "do": F.col("do")}
    long = r.select(
        "study_id", "trial_number", "nmae",
        F.stack(F.lit(len(AXES)), *[x for i, a in enumerate(AXES) for x in (F.lit(a), F.lit(i), raw[a].cast("double"))]).alias(
            "axis", "axis_order", "raw_value"
        ),
    )
    observed = long.groupBy("study_id", "axis").agg(F.min("raw_value").alias("_min"), F.max("raw_value").alias("_max"))
    for axis, (lo, hi) in (ranges or {}).items():
        fixed = F.col("axis") == axis
        observed = observed.withColumns({
            "_min": F.when(fixed, F.lit(float(lo))).otherwise(F.col("_min")),
            "_max": F.when(fixed, F.lit(float(hi))).otherwise(F.col("_max")),
        })
    first = observed.where(F.col("axis") == "st").select("study_id", F.col("_min").alias("_min0"), F.col("_max").alias("_max0"))
    colour = report.groupBy("study_id").agg(F.min("nmae").alias("_cmin"), F.max("nmae").alias("_cmax"))
    if colour_range is not None:
        colour = colour.withColumns({"_cmin": F.lit(float(colour_range[0])), "_cmax": F.lit(float(colour_range[1]))})
    j = long.join(observed, ["study_id", "axis"]).join(first, "study_id", "left").join(colour, "study_id")
    pos = F.when(F.col("axis_order") == 0, F.col("raw_value")).when(
        F.col("_max") != F.col("_min"),
        (F.col("raw_value") - F.col("_min")) / (F.col("_max") - F.col("_min")) * (F.col("_max0") - F.col("_min0")) + F.col("_min0"),
    )
    col = F.when(F.col("_cmax") != F.col("_cmin"), (F.col("nmae") - F.col("_cmin")) / (F.col("_cmax") - F.col("_cmin")))
    return j.select(
        "study_id", "trial_number", "axis", F.col("axis_order").cast("int"), "raw_value", pos.alias("position"), col.alias("colour")
    )


#: Bounds of the axes that are equal in every study's plot; the others span the observed values.
AXIS_BOUNDS = {"nhu": (32, 1024), "nhl": (1, 10), "lr": (1e-5, 1e-3), "wd": (1e-6, 1e-3), "do": (0, 0.5), "nmae": (0, 12.5)}


def shared_parallel_axes(report: DataFrame) -> DataFrame:
    """Positions of the trials of all studies on the same parallel axes, once for each column that leads and colours the plot.

    The other seven columns are the axes, rescaled onto the first one's range.
    ``st`` and ``bs`` become 0-based codes of their sorted distinct values over all
    studies. Values beyond the fixed bounds are not clipped; nMAE colours from 1 to 10.
    """
    columns = [*AXES, "nmae"]
    known = F.broadcast(report.agg(*[F.array_sort(F.collect_set(c)).alias(f"_{c}") for c in ("st", "bs")]))  # one row
    rows = report.crossJoin(known)

    def parts(name: str) -> tuple[Column, Column, Column]:
        """Value, lower and upper bound of a column, as doubles."""
        if name in AXIS_BOUNDS:
            low, high = AXIS_BOUNDS[name]
            return F.col(name).cast("double"), F.lit(float(low)), F.lit(float(high))
        code = F.when(F.col(name).isNotNull(), F.array_position(f"_{name}", F.col(name)) - 1)
        return code.cast("double"), F.lit(0.0), F.when(F.size(f"_{name}") > 0, F.size(f"_{name}") - 1.0)

    def share(name: str) -> Column:
        value, low, high = parts(name)
        return F.when(high != low, (value - low) / (high - low))

    places = []
    for leading in columns:
        colour = (parts(leading)[0] - 1) / 9 if leading == "nmae" else share(leading)
        axes = [c for c in columns if c != leading]
        _, low, high = parts(axes[0])
        for i, axis in enumerate(axes):
            value = parts(axis)[0]
            position = share(axis) * (high - low) + low if i else value
            places.append(F.struct(
                F.lit(leading).alias("leading"), F.lit(axis).alias("axis"), F.lit(i).alias("axis_order"),
                value.alias("raw_value"), position.alias("position"), colour.alias("colour"),
            ))
    return rows.select("study_id", "trial_number", F.inline(F.array(*places)))


def compare_feature_sets(report_with_set: DataFrame, n: int = 10,
                         feature_sets: tuple[str, ...] = ("X1", "X2", "X3", "X4")) -> DataFrame:
    """Each feature set's ``n`` best tuning trials, with model size mapped to a 50–200 marker size.

    Takes the study report or the rows read back from its summary files. Those
    have no study_id; ties are then broken by trial number and study_id is null.
    """
    if "study_id" not in report_with_set.columns:
        report_with_set = report_with_set.withColumn("study_id", F.lit(None).cast("long"))
    rows = report_with_set.where(F.col("feature_set").isin(*feature_sets))
    w = Window.partitionBy("feature_set").orderBy(F.col("val_loss").asc_nulls_last(), "study_id", "trial_number")
    kept = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    overall = kept.agg(
        F.min("nparams").alias("min_params"), F.max("nparams").alias("max_params"), F.min("nmae").alias("best_nmae")
    )
    # The overall aggregate is a single row; attach it with an equi-join on a constant key.
    j = kept.withColumn("_one", F.lit(1)).join(F.broadcast(overall.withColumn("_one", F.lit(1))), "_one")
    marker = F.when(F.col("max_params") == F.col("min_params"), F.lit(125.0)).otherwise(
        F.lit(50.0) + F.lit(150.0) * (F.col("nparams") - F.col("min_params")) / (F.col("max_params") - F.col("min_params"))
    )
    return j.select(
        "feature_set", "study_id", "trial_number", "duration", "nmae", "nparams", marker.alias("marker_size"),
        "best_nmae", "min_params", F.floor((F.col("min_params") + F.col("max_params")) / 2).cast("long").alias("mid_params"),
        "max_params",
    )


def study_compute_report(current: DataFrame, epochs: DataFrame) -> DataFrame:
    """Trials, epochs run and minutes spent per study and current state."""
    n_ep = unique_epochs(epochs).groupBy("trial_id").agg(F.count(F.lit(1)).alias("_e"))
    j = current.join(n_ep, "trial_id", "left")
    return j.groupBy("study_id", "state").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("n_epochs"),
        F.sum(minutes_between("datetime_start", "datetime_complete")).alias("total_minutes"),
    ).withColumn("mean_epochs", F.col("n_epochs") / F.col("n_trials"))


def time_to_target_by_study(current: DataFrame, epochs: DataFrame, limit: float = 3.0) -> DataFrame:
    """Per study: trials with epochs, how many reached validation nMAE ≤ limit, and how fast the first did."""
    u = unique_epochs(epochs)
    per = u.groupBy("trial_id").agg(
        F.min(F.when((F.col("val_nmae") <= limit) & ~F.isnan("val_nmae"), F.struct("epoch", "elapsed_min"))).alias("_f")
    )
    j = current.select("trial_id", "study_id").join(per, "trial_id")
    return j.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count("_f").alias("n_reaching"),
        F.min("_f.epoch").cast("int").alias("min_epoch"),
        F.min("_f.elapsed_min").alias("min_minutes"),
        F.avg("_f.elapsed_min").alias("mean_minutes"),
    )


def best_checkpoint(epochs: DataFrame, weights: DataFrame) -> DataFrame:
    """Per trial: the earliest epoch with the lowest validation loss, and the same among epochs with saved weights."""
    u = unique_epochs(epochs).select("trial_id", "epoch", "val_loss")
    saved = weights.select("trial_id", "epoch").distinct()
    flagged = u.join(saved.withColumn("_saved", F.lit(True)), ["trial_id", "epoch"], "left")
    key = F.when(~F.isnan("val_loss"), F.struct("val_loss", "epoch"))
    best = flagged.groupBy("trial_id").agg(
        F.min(key).alias("_b"), F.min(F.when(F.col("_saved"), key)).alias("_s")
    ).select(
        "trial_id", F.col("_b.epoch").alias("best_epoch"), F.col("_b.val_loss").alias("best_val_loss"),
        F.col("_s.epoch").alias("best_saved_epoch"),
    )
    return best.join(saved.withColumn("_has", F.lit(True)), (best.trial_id == saved.trial_id) & (best.best_epoch == saved.epoch), "left").select(
        best.trial_id, F.col("best_epoch").cast("int"), "best_val_loss", F.col("best_saved_epoch").cast("int"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_checkpoint"),
    )
