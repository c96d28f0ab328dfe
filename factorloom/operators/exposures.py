"""Portfolio factor exposures, measured as the mean standardized factor values of the holdings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.columns import MONTH_KEYS
from factorloom.frames import aggregate_for_skew_join, create_small_df, union_by_name
from factorloom.functions.values import array, text, explode_with_position
from factorloom.operators.scaling import standardize
from factorloom.sections.arrays import PACKED, pack_columns_sql
from factorloom.sections.panel import CrossSections
from factorloom.sources.storage import checkpoint

_LEGS = ("long", "short")


def leg_exposures(
    holdings: DataFrame, panel: DataFrame, models: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Compute each model's long, short and net exposure to each factor, averaged over `months`.

    A holding's exposure is its z-score within the full panel for that month, averaged if its id is
    duplicated there. Holdings with no z-score are excluded for that factor, and a month is
    included only if both legs have an exposure. All models share a single join to the panel.
    """
    join_keys = ["id", *MONTH_KEYS]
    weight_exprs = {
        f"{leg}_{model_index}": f"count_if(model = {text(model)} AND leg = '{leg}')"
        for (model_index, model), leg in product(enumerate(models), _LEGS)
    }
    weights_df = aggregate_for_skew_join(
        union_by_name(
            [
                holdings.filter("leg IS NOT NULL").select(*join_keys, "model", "leg"),
                panel.select(*join_keys),
            ]
        ),
        join_keys,
        [
            "count_if(leg IS NULL) AS copies",
            *(f"{sql} AS {name}" for name, sql in weight_exprs.items()),
        ],
    )
    # Spark estimates an array's size as one element, so an inner join would broadcast the panel.
    # Joining before standardizing also shuffles raw values, which compress far better than z-scores.
    weighted_df = (
        panel.selectExpr(*join_keys, f"{pack_columns_sql(factors)} AS {PACKED}")
        .join(
            weights_df.filter(f"{' + '.join(weight_exprs)} > 0").hint("shuffle_hash"),
            join_keys,
            "left",
        )
        .select(*weights_df.columns, PACKED)
    )
    sections = standardize(CrossSections.of_packed(weighted_df, factors))
    standardized_df = checkpoint(sections.packed().filter("copies IS NOT NULL"))
    zscores_df = standardized_df.selectExpr(
        *join_keys, *weight_exprs, "copies", explode_with_position(PACKED, "z")
    ).dropna(subset="z")
    averaged_duplicates_df = (
        zscores_df.filter("copies > 1")
        .groupBy(zscores_df.columns[:-1])
        .agg(F.avg("z").alias("z"))
    )

    model_exposures_sql = array(
        f"""struct({text(model)} AS model,
            try_divide(sum(long_{model_index} * z), sum(long_{model_index})) AS long_leg,
            try_divide(sum(short_{model_index} * z), sum(short_{model_index})) AS short_leg)"""
        for model_index, model in enumerate(models)
    )
    mean_exposures_df = (
        union_by_name([zscores_df.filter("copies = 1"), averaged_duplicates_df])
        .groupBy(*MONTH_KEYS, "slot")
        .agg(F.expr(f"{model_exposures_sql} AS by_model"))
        .selectExpr(f"{sections.name_of()} AS feature", "inline(by_model)")
        .dropna()
        .groupBy("model", "feature")
        .agg(
            F.expr("count(*) AS months"),
            *(F.expr(f"avg({leg}_leg) AS {leg}_exposure") for leg in _LEGS),
        )
    )
    return (
        create_small_df(
            panel.sparkSession, product(models, factors), "model string, feature string"
        )
        .join(mean_exposures_df, ["model", "feature"], "left")
        .fillna({"months": 0})
        .selectExpr("*", "long_exposure - short_exposure AS net_exposure")
    )
