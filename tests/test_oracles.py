"""Relational and profiling jobs against DuckDB SQL stating the same result.

Each job is run on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys), and compared row by row with the SQL kept beside the job.
"""

import os

import pytest

from gridlearn.plans import accounts, census, snowflake, text

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (accounts, "account_address_city_country"),
    (accounts, "account_usage_aggregates"),
    (accounts, "account_selection_aggregates"),
    (accounts, "subscription_nested_aggregates"),
    (accounts, "usage_partition_counts"),
    (accounts, "usage_partition_stats"),
    (accounts, "usage_vectors"),
    (accounts, "usage_subscription_at_key"),
    (accounts, "usage_above_account_mean"),
    (accounts, "usage_selection_union"),
    (accounts, "account_city_peers"),
    (accounts, "extract_usage_account_keys"),
    (accounts, "usage_calendar_features"),
    (accounts, "profile_target_classes"),
    (census, "profile_numerical_columns"),
    (census, "profile_categorical_columns"),
    (census, "group_frequent_values"),
    (census, "census_rule_columns"),
    (census, "census_data_grid"),
    (census, "recode_center_min_max"),
    (census, "recode_rank_normalization"),
    (census, "recode_pair_cells"),
    (census, "recode_conditional_info"),
    (census, "baseline_predictor"),
    (census, "split_stratified_census"),
    (census, "eval_regression_errors"),
    (census, "eval_rec_curve"),
    (snowflake, "sort_usages_by_key"),
    (snowflake, "duration_value_rank"),
    (text, "review_word_features"),
    (snowflake, "sample_accounts_complement"),
    (snowflake, "assign_folds_accounts"),
    (snowflake, "split_snowflake_train_test"),
    (accounts, "construct_selection_features"),
    (census, "parse_sparse_signals"),
    (text, "review_token_features"),
]


def _dirs():
    root = data_root()
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(root, "odd")) else os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("data_dir", _dirs(), ids=lambda d: os.path.basename(d))
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, module, name, data_dir):
    df = getattr(module, name)(spark, data_dir)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(df, duck(data_dir), sql)
