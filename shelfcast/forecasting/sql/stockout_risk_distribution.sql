-- uses: stockout_risk_labels
SELECT stockout_risk, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM stockout_risk_labels
GROUP BY stockout_risk
