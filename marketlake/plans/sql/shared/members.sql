-- Each watchlist with each coin that it tracks.
SELECT DISTINCT watchlist_id, id, vs_currency
FROM (SELECT *, unnest(string_split(requested_ids, ',')) AS id FROM watchlists)
WHERE vs_currency IS NOT NULL AND id <> ''
