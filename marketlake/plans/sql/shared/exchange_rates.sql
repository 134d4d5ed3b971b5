-- Per currency and hour, the rates to usd that the coins with a close in both imply.
-- uses: hourly_closes
SELECT vs_currency, hour_start,
       count(*) AS coin_count,
       median(rate) AS units_per_usd,
       min(rate) AS min_rate,
       max(rate) AS max_rate
FROM (
    SELECT other.vs_currency, hour_start, other.close_price / base.close_price AS rate
    FROM hourly_closes AS other JOIN hourly_closes AS base USING (id, hour_start)
    WHERE base.vs_currency = 'usd' AND other.vs_currency <> 'usd'
)
GROUP BY ALL
