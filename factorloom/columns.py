"""Column names of the security-month panel and the declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONTH_KEYS = ("year", "month")
PARTITION_KEYS = ("folder_year", "folder_month")
SECURITY_KEYS = ("gvkey", "iid", "excntry")
SECURITY_MONTH_KEYS = SECURITY_KEYS + MONTH_KEYS
ROW_KEYS = ("id", *MONTH_KEYS)
EXPORT_COL = "export_name"
RETURN_COL = "stock_ret"
NEXT_RETURN_COL = "stock_ret_t1"
PREDICTION_COL = "pred_ret_t1"
FORECAST_MODELS = ("model_a", "model_b", "model_c", "model_d")

# The 40 factors retained at ingestion, in raw panel column order.
CORE_FACTORS = tuple("""
    niq_be prc_highprc_252d niq_at mispricing_perf ni_be ebit_bev me ret_12_1 ni_me corr_1260d
    op_atl1 ope_be ocf_at op_at qmj_prof ope_bel1 prc eqnpo_12m qmj seas_1_1na age ebitda_mev
    ocf_me ret_9_1 fcf_me f_score qmj_safety ret_12_7 cop_atl1 cop_at ret_6_1 dolvol_126d
    intrinsic_value niq_be_chg1 div12m_me ni_inc8q gp_at be_gr1a niq_at_chg1 resff3_12_1
    """.split())

# The 108 factors that follow the core factors in the raw panel.
OTHER_FACTORS = tuple("""
    aliq_at aliq_mat ami_126d at_be at_gr1 at_me at_turnover be_me beta_60m beta_dimson_21d
    betabab_1260d betadown_252d bev_mev bidaskhl_21d capex_abn capx_gr1 capx_gr2 capx_gr3 cash_at
    chcsho_12m coa_gr1a col_gr1a coskew_21d cowc_gr1a dbnetis_at debt_gr3 debt_me dgp_dsale
    dolvol_var_126d dsale_dinv dsale_drec dsale_dsga earnings_variability ebit_sale emp_gr1 eq_dur
    eqnetis_at eqnpo_me eqpo_me fnl_gr1a gp_atl1 inv_gr1 inv_gr1a iskew_capm_21d iskew_ff3_21d
    iskew_hxz4_21d ivol_capm_21d ivol_capm_252d ivol_ff3_21d ivol_hxz4_21d kz_index lnoa_gr1a
    lti_gr1a market_equity mispricing_mgmt ncoa_gr1a ncol_gr1a netdebt_me netis_at nfna_gr1a ni_ar1
    ni_ivol niq_su nncoa_gr1a noa_at noa_gr1a o_score oaccruals_at oaccruals_ni ocf_at_chg1
    ocfq_saleq_std opex_at pi_nix ppeinv_gr1a qmj_growth rd5_at rd_me rd_sale resff3_6_1 ret_1_0
    ret_3_1 ret_60_12 rmax1_21d rmax5_21d rmax5_rvol_21d rskew_21d rvol_21d sale_bev sale_emp_gr1
    sale_gr1 sale_gr3 sale_me saleq_gr1 saleq_su seas_1_1an seas_2_5an seas_2_5na sti_gr1a
    taccruals_at taccruals_ni tangibility tax_gr1a turnover_126d turnover_var_126d z_score
    zero_trades_126d zero_trades_21d zero_trades_252d
    """.split())

FACTORS = CORE_FACTORS + OTHER_FACTORS

# Linear models use `market_equity` as the size factor; tree models exclude the share price.
PREDICTORS = tuple(name for name in FACTORS if name != "me")
TREE_EXCLUDED_FACTORS = ("prc",)
TREE_FEATURES = tuple(
    name for name in CORE_FACTORS if name not in TREE_EXCLUDED_FACTORS
)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def double_types(columns: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to `DoubleType`, for use with `build_schema`."""
    return dict.fromkeys(columns, DoubleType())


_MONTH_TYPES = {"year": IntegerType(), "month": IntegerType()}
_SECURITY_TYPES = {"gvkey": LongType(), "iid": StringType(), "excntry": StringType()}

BASE_COLUMN_TYPES = {
    "id": LongType(),
    "date": DateType(),
    "ret_eom": DateType(),
    **_SECURITY_TYPES,
    RETURN_COL: DoubleType(),
    **_MONTH_TYPES,
    "char_date": DateType(),
    "char_eom": DateType(),
}
BASE_COLUMNS = tuple(BASE_COLUMN_TYPES)
CORE_COLUMNS = BASE_COLUMNS + CORE_FACTORS

PANEL_SCHEMA = build_schema(**BASE_COLUMN_TYPES, **double_types(FACTORS))
CORE_SCHEMA = build_schema(**BASE_COLUMN_TYPES, **double_types(CORE_FACTORS))
LINE_SCHEMA = build_schema(file_id=LongType(), line_no=LongType(), line=StringType())
SCORE_SCHEMA = build_schema(**_SECURITY_TYPES, **_MONTH_TYPES, score=FloatType())
MARKET_SCHEMA = build_schema(**_MONTH_TYPES, mkt_rf=DoubleType())

# In deliveries, each row's own month keys are unvalidated strings.
DELIVERY_SCHEMA = build_schema(
    row_id=LongType(),
    delivery_no=IntegerType(),
    folder_year=IntegerType(),
    folder_month=IntegerType(),
    revised_at=TimestampNTZType(),
    **(BASE_COLUMN_TYPES | dict.fromkeys(MONTH_KEYS, StringType())),
    **double_types(CORE_FACTORS),
)


def panel_schema(columns: Iterable[str], id_type: DataType = LongType()) -> StructType:
    """Build a panel schema for `columns`, treating every non-base column as a double factor."""
    base_types = BASE_COLUMN_TYPES | {"id": id_type}
    return build_schema(
        **{name: base_types.get(name, DoubleType()) for name in columns}
    )


def forecast_schema(
    models: Iterable[str] = FORECAST_MODELS, id_type: DataType = LongType()
) -> StructType:
    """Build the portfolio evaluation input schema: id, month, realized return and model columns."""
    return build_schema(
        id=id_type, **_MONTH_TYPES, **double_types([RETURN_COL, *models])
    )
