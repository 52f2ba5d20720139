-- Listing rows with the table defaults and their snapshot month.
SELECT listing_id, _snapshot_date, price, market_hash_name, def_index, paint_index, paint_seed, float_value,
       is_stattrak, is_souvenir, wear_name, coalesce(stickers, '[]') AS stickers, coalesce(keychains, '[]') AS keychains,
       coalesce(scm_price, 0) AS scm_price, _ingested_at,
       (year(_snapshot_date) * 100 + month(_snapshot_date))::INTEGER AS snapshot_month
FROM listing_snapshots
