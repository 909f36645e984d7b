-- uses: forecast_recommendations, alert_action_upsert
SELECT greatest(high_risk + medium_risk - resolved - reviewed, 0) AS open_alerts, *
FROM (
    SELECT (SELECT count(*) FROM forecast_recommendations WHERE stockout_risk = 'HIGH')
               AS high_risk,
           (SELECT count(*) FROM forecast_recommendations WHERE stockout_risk = 'MEDIUM')
               AS medium_risk,
           count(*) FILTER (action_status = 'RESOLVED') AS resolved,
           count(*) FILTER (action_status IN ('REVIEWED', 'ACKNOWLEDGED')) AS reviewed
    FROM alert_action_upsert
)
