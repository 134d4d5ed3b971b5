-- uses: listed_coins
SELECT listed_at, vs_currency,
       count(*) AS coin_count,
       sum(cap) AS total_market_cap,
       arg_min(id, place) AS leader_id,
       max(share) AS leader_share,
       sum(share) FILTER (place <= 10) AS top10_share,
       sum(share * share) AS concentration
FROM (
    SELECT *, cap / sum(cap) OVER (PARTITION BY listed_at, vs_currency) AS share FROM listed_coins
)
GROUP BY ALL
