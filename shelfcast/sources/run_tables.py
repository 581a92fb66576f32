"""Names and schemas of the two tables in which training runs are logged."""

HISTORY_TABLE = "model_run_history"
IMPORTANCE_TABLE = "model_feature_importance"

RUN_SCHEMA = (
    "run_id string, ts timestamp, model_name string, params_json string, "
    "n_train bigint, n_test bigint, rmse double, r2 double"
)
IMPORTANCE_SCHEMA = "run_id string, feature string, importance double"
