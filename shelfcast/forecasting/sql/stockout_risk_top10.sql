-- uses: stockout_risk_labels
SELECT row_number() OVER (
           ORDER BY rolling_7_stockout_days DESC, rolling_7_mean DESC, store_id, product_id, dt
       )::INT AS position,
       *
FROM stockout_risk_labels
QUALIFY position <= 10
