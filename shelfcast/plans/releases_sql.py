"""DuckDB SQL for the model registry queries."""

from shelfcast.plans.evaluation_sql import SELECT_BEST_RUNS
from shelfcast.plans.monitoring_sql import MONITOR_MODEL_DRIFT

CURRENT_VERSIONS = """(
SELECT * FROM model_registry WHERE stage = 'Production'
QUALIFY version_nbr = max(version_nbr) OVER (PARTITION BY store_nbr, family)
)"""


def _registry_after_release_sql(action: str) -> str:
    """Build SQL for the registry with each `targets` version as its series' only production one."""
    return f"""
SELECT version_id, store_nbr, family, version_nbr, run_id, new_stage AS stage,
       CASE WHEN new_stage = old_stage THEN 'unchanged'
            WHEN new_stage = 'Production' THEN '{action}' ELSE 'archived' END AS action
FROM (SELECT r.*, r.stage AS old_stage,
             CASE WHEN r.version_nbr = t.target THEN 'Production'
                  WHEN r.stage = 'Production' AND t.target IS NOT NULL THEN 'Archived'
                  ELSE r.stage END AS new_stage
      FROM model_registry r LEFT JOIN targets t USING (store_nbr, family))
"""


PROMOTE_BEST_RUNS = f"""
WITH targets AS (
    SELECT store_nbr, family, w.run_id AS winner,
           max(r.version_nbr) FILTER (r.run_id = w.run_id) AS holder,
           coalesce(holder, max(r.version_nbr) + 1, 1) AS target
    FROM ({SELECT_BEST_RUNS}) w LEFT JOIN model_registry r USING (store_nbr, family)
    WHERE is_winner GROUP BY store_nbr, family, w.run_id)
SELECT * EXCLUDE (version_id) FROM ({_registry_after_release_sql("promoted")})
UNION ALL
SELECT store_nbr, family, target, winner, 'Production', 'added' FROM targets WHERE holder IS NULL
"""

ROLLBACK_DRIFTED_MODELS = f"""
WITH targets AS (
    SELECT live.store_nbr, live.family, max(earlier.version_nbr) AS target
    FROM {CURRENT_VERSIONS} live
    JOIN ({MONITOR_MODEL_DRIFT}) drift ON drift.run_id = live.run_id AND drift.severity = 'high'
    JOIN model_registry earlier
        ON earlier.store_nbr = live.store_nbr AND earlier.family = live.family
       AND earlier.stage = 'Archived' AND earlier.version_nbr < live.version_nbr
       AND earlier.run_id <> live.run_id
    GROUP BY ALL)
{_registry_after_release_sql("restored")}
"""

PRODUCTION_LINEAGE_AUDIT = """
SELECT v.version_id, v.store_nbr, v.family, v.run_id, model, code_version, data_version,
       CASE WHEN r.run_id IS NULL THEN 'no_run'
            WHEN status <> 'FINISHED' THEN 'not_finished'
            WHEN coalesce(code_version, '') = '' THEN 'no_code_version'
            WHEN coalesce(data_version, '') = '' THEN 'no_data_version'
            ELSE 'none' END AS problem,
       count(*) OVER (PARTITION BY v.store_nbr, v.family) - 1 AS rivals
FROM model_registry v LEFT JOIN model_runs r ON r.run_id = v.run_id
WHERE stage = 'Production'
"""
