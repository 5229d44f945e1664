"""Champion/challenger evaluation of a newly fitted chain against the current one, on rows held out from both.

Both chains score each row in the same pass, so the comparison is paired and only partial aggregates are shuffled.
With enough rows any difference is statistically significant, so a difference must also exceed a margin. This keeps
verdicts comparable across dataset sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    grouping,
    lit,
    map_from_arrays,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from marketsift.models.chain import FittedChain

# A difference in loss counts only if it exceeds the margin plus this many standard errors.
MARGIN = 0.02
STANDARD_ERRORS = 2.0

PRICE_MODEL = "price_model"
ALL_ROWS = "all"


def _losses(chain: FittedChain) -> Column:
    """Build a map from model name to the loss of a scored row.

    Classifiers use 0-1 loss against the chain's own segment, and the price model uses squared error.
    """
    segment = col("segment")
    target = chain.price.target
    losses = {
        name: when(col(name) == segment, 0.0).otherwise(1.0)
        for name in chain.classifiers
    }
    losses[PRICE_MODEL] = F.pow(col(f"predicted_{target}") - col(target), 2)
    return map_from_arrays(lit(list(losses)), array(*losses.values()))


def try_chains(
    current: FittedChain,
    new: FittedChain,
    df: DataFrame,
    by: str,
    margin: float = MARGIN,
) -> DataFrame:
    """Return both chains' loss and a ``verdict`` per ``model``, for each value of column ``by`` and for ``ALL_ROWS``.

    The loss is the error rate for classifiers and the fraction of variance unexplained for the price model. The new
    model is rated ``better``, ``worse`` or ``even``. It is also ``even`` when a loss is undefined (e.g. for a constant
    target) or the group has a single row. Incomplete rows are excluded.
    """
    if margin < 0:
        raise ValueError("the margin cannot be negative")
    scored_df = current.transform(df).select(
        *df.columns, _losses(current).alias("_losses")
    )
    target = col(new.price.target).alias("target")
    paired_df = new.transform(scored_df).select(
        by, target, "_losses", explode(_losses(new)).alias("model", "after")
    )
    current_loss = col("_losses")[col("model")]
    new_loss = col("after")
    normaliser = when(col("model") == PRICE_MODEL, var_pop("target")).otherwise(1.0)
    metrics_df = paired_df.groupingSets([[by, "model"], ["model"]], by, "model").agg(
        grouping(by).alias("_is_total"),
        count("*").alias("test_rows"),
        try_divide(avg(current_loss), normaliser).alias("loss_before"),
        try_divide(avg(new_loss), normaliser).alias("loss"),
        try_divide(
            stddev_samp(new_loss - current_loss), sqrt(count("*")) * normaliser
        ).alias("standard_error"),
    )
    loss_delta = col("loss") - col("loss_before")
    threshold = margin + STANDARD_ERRORS * col("standard_error")
    verdict = (
        when(loss_delta > threshold, "worse")
        .when(loss_delta < -threshold, "better")
        .otherwise("even")
    )
    group_label = when(col("_is_total") == 1, ALL_ROWS).otherwise(col(by))
    return metrics_df.withColumns({by: group_label, "verdict": verdict}).drop(
        "_is_total"
    )
